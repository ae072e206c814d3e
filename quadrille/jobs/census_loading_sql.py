"""DuckDB SQL reference queries for the census loading jobs."""

from quadrille.jobs.inputs_sql import (
    CELL_LINES,
    NUMBER_PATTERN,
    box_wkt_sql,
    filter_located_cells,
    shapes,
)

_REV = "ind_srf * ind_c / nullif(ind_r, 0) AS rev"
_SHARES = """
    (ind_r - ind_age6) * ind_c / nullif(ind_r, 0) AS m25ans, ind_age7 * ind_c / nullif(ind_r, 0) AS p65ans,
    men_basr * ind_c / nullif(ind_r, 0) AS men_basr, men * ind_c / nullif(ind_r, 0) AS men,
    men_coll * ind_c / nullif(ind_r, 0) AS men_coll, men_prop * ind_c / nullif(ind_r, 0) AS men_prop
"""

MAINLAND_CELLS_WITH_ZONES = f"SELECT * FROM ({filter_located_cells('FROM mainland_cells')}) JOIN mainland_zones USING (idk)"

CELL_FILE_LOAD = CELL_LINES

MAINLAND_CENSUS_PREPARE = f"""
    SELECT id, i, j, {box_wkt_sql("200 * j", "200 * i - 200", "200 * j + 200", "200 * i")} AS geom, 3035 AS srid,
        ind_c AS pop, {_REV}, {_SHARES}
    FROM ({MAINLAND_CELLS_WITH_ZONES})
"""

ISLAND_CENSUS_PREPARE = f"""
    WITH outlines AS MATERIALIZED ({shapes("FROM island_shapes")})
    SELECT fid, id, xmin, ymin, xmax, ymax, ceil(ymax / 200)::BIGINT AS i, floor(xmin / 200)::BIGINT AS j,
        {box_wkt_sql("xmin", "ymin", "xmax", "ymax")} AS geom, 32740 AS srid,
        ind_c AS pop, ind_srf / nullif(ind_r, 0) AS mrev, {_SHARES}
    FROM outlines JOIN island_cells USING (id) JOIN island_zones USING (idk)
    WHERE kind IS NOT NULL
"""

_ZONE_VALUES = """
    WITH lines AS MATERIALIZED (
        SELECT line_id, line_no, [
            nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(',' || line, ',("([^"]|"")*"?|[^,]*)', 1)
        ] AS fields
        FROM zone_lines
    ),
    header AS (SELECT DISTINCT [lower(name) FOR name IN fields] AS names FROM lines WHERE line_no = 1)
    SELECT line_id, unnest(range(1, len(names) + 1))::INTEGER AS column_no,
        unnest(names) AS column_name, unnest(fields) AS value
    FROM header LEFT JOIN (FROM lines WHERE line_no != 1) ON len(fields) = len(names)
"""
_NUMBER = f"CASE WHEN regexp_full_match(value, '{NUMBER_PATTERN}') THEN try_cast(value AS DOUBLE) END"
_INTEGER = "CASE WHEN regexp_full_match(value, '[-+]?[0-9]+') THEN try_cast(value AS BIGINT) END"

ZONE_FILE_LOAD = f"""
    SELECT column_no, column_name,
        CASE WHEN count(value) = 0 OR count({_NUMBER}) < count(value) THEN 'string'
            WHEN count({_INTEGER}) = count(value) THEN 'bigint' ELSE 'double' END AS column_type,
        count(value) AS filled_count, count(line_id) - count(value) AS null_count,
        CASE WHEN column_type != 'string' THEN sum({_NUMBER}) END AS total,
        CASE WHEN column_type = 'string' THEN max(length(value))::INTEGER END AS max_length
    FROM ({_ZONE_VALUES}) GROUP BY column_no, column_name
"""

_ZONE_MEASURES = ", ".join(
    f"max({_NUMBER}) FILTER (column_name = '{name}') AS {name}"
    for name in (
        "ind_r",
        "ind_srf",
        "ind_age6",
        "ind_age7",
        "men_basr",
        "men",
        "men_coll",
        "men_prop",
    )
)
CENSUS_FILES_TO_GRID = f"""
    WITH zones AS (
        SELECT line_id AS zone_line_id, max(value) FILTER (column_name = 'idk') AS idk, {_ZONE_MEASURES}
        FROM ({_ZONE_VALUES}) GROUP BY line_id
    )
    SELECT line_id AS cell_line_id, zone_line_id, i, j, ind_c AS pop, {_REV}, {_SHARES}
    FROM ({filter_located_cells(CELL_LINES)}) JOIN zones USING (idk)
"""

CENSUS_EDITION_MERGE = rf"""
    WITH earlier AS (SELECT id, sum(ind_c) AS old_ind_c FROM mainland_cells WHERE id NOT IN ('', '\N') GROUP BY id),
    later AS (SELECT id, sum(ind_c) AS new_ind_c FROM ({CELL_LINES}) WHERE id IS NOT NULL GROUP BY id)
    SELECT id, old_ind_c, new_ind_c, CASE
        WHEN earlier.id IS NULL THEN 'inserted'
        WHEN later.id IS NULL THEN 'deleted'
        WHEN old_ind_c IS NOT DISTINCT FROM new_ind_c THEN 'unchanged'
        ELSE 'updated' END AS outcome
    FROM earlier FULL JOIN later USING (id)
"""

ZONE_BALANCE_AUDIT = """
    WITH cells AS (SELECT idk, count(*) AS n_cells, sum(ind_c) AS cell_pop FROM mainland_cells GROUP BY idk),
    zones AS (SELECT idk, count(*) AS n_zones, sum(ind_r) AS zone_pop FROM mainland_zones GROUP BY idk)
    SELECT idk, coalesce(n_cells, 0) AS cell_rows, coalesce(n_zones, 0) AS zone_rows, cell_pop, zone_pop, CASE
        WHEN n_zones IS NULL THEN 'no_zone'
        WHEN n_cells IS NULL THEN 'no_cells'
        WHEN n_zones > 1 THEN 'repeated_zone'
        WHEN cell_pop IS NULL OR zone_pop IS NULL OR zone_pop = 0 THEN 'no_population'
        WHEN abs(cell_pop - zone_pop) > 0.001 THEN 'unbalanced'
        ELSE 'balanced' END AS status
    FROM cells FULL JOIN zones USING (idk) WHERE idk IS NOT NULL
"""
