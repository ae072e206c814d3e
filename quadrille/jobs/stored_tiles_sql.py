"""DuckDB reference queries for the stored tile jobs. Jobs that need gzip are omitted because DuckDB has no gzip functions."""

_VALID_TILES = """
    FROM tile_store
    WHERE tile_data IS NOT NULL AND least(tile_column, tile_row) >= 0
        AND greatest(tile_column, tile_row) < 1::BIGINT << zoom_level
"""

TILE_STORE_INVENTORY = f"""
    WITH tiles AS (
        SELECT tileset, edition, zoom_level, tile_column, tile_row,
            count(*) - 1 AS rewrites, arg_max(octet_length(tile_data), tile_id) AS size
        FROM ({_VALID_TILES}) GROUP BY ALL
    )
    SELECT t.tileset, t.edition, t.zoom_level, count(*) AS tiles, sum(t.rewrites)::BIGINT AS rewrites,
        sum(t.size)::BIGINT AS total_bytes, max(t.size) AS largest_bytes, count(*) - count(p.size) AS orphans
    FROM tiles t LEFT JOIN tiles p ON p.tileset = t.tileset AND p.edition = t.edition
        AND p.zoom_level = t.zoom_level - 1 AND p.tile_column = t.tile_column // 2 AND p.tile_row = t.tile_row // 2
    GROUP BY ALL
"""

TILE_STORE_MERGE = f"""
    SELECT tileset, zoom_level, tile_column, tile_row, tile_id, edition, tile_format,
        count(*) OVER address AS versions, sha256(tile_data) AS data_sha256
    FROM ({_VALID_TILES})
    WINDOW address AS (PARTITION BY tileset, zoom_level, tile_column, tile_row)
    QUALIFY row_number() OVER (address ORDER BY edition DESC, tile_id DESC) = 1
"""
