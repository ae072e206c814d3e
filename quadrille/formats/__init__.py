"""Encoders and decoders for binary formats that Spark does not support natively. These helpers run inside tasks."""
