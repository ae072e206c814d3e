"""Output sinks: updatable tables, tile tables, tile trees and their metadata."""
