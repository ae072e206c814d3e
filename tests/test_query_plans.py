"""Tests for the query plan properties that job performance at scale depends on."""

import re

import pytest

from quadrille.grid import GridSpec
from quadrille.jobs import census_maps, geometry, grids, legends, pyramids, tiling
from quadrille.jobs.inputs import FINE_GRID, FINE_ZOOMS, ISLAND_GRID, build_fine_pyramid
from quadrille.operators.census import ApportionmentRule, apportion, apportion_summed
from quadrille.operators.geojson import geojson_tiles
from quadrille.operators.mvt import mvt_tiles
from quadrille.operators.pyramid import build_pyramid, sum_measures


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("job", "shuffles", "python_steps"),
    [
        (pyramids.stepped_pyramid, 2, 0),
        (pyramids.level_stats, 4, 0),
        (tiling.geojson_tiles, 3, 0),
        (tiling.mvt_tiles, 3, 1),
        (tiling.sliver_tile_audit, 3, 0),
        (tiling.approx_export_size, 1, 0),
        (census_maps.disclosure_blocks, 2, 0),
        (geometry.cell_corners_reprojected, 1, 0),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_join(
    spark, rough_dir, explain, job, shuffles, python_steps
):
    plan = explain(job(spark, rough_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        shuffles,
        0,
    )
    assert len(re.findall("InArrow|EvalPython|InPandas", plan)) == python_steps
    assert "SinglePartition" not in plan and "geom#" not in plan


@pytest.mark.parametrize(
    "job",
    [
        tiling.cell_tile_pairs,
        legends.quantile_breaks,
        legends.quantile_classes,
        grids.gap_fill,
    ],
)
def test_plan_has_no_nested_loop_join_or_single_partition(runs, explain, job):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition", explain(runs(job).result)
    )


def test_viewport_filter_is_pushed_down(spark, rough_dir, explain):
    plan = explain(pyramids.viewport_extract(spark, rough_dir), "formatted")
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(j,.*LessThanOrEqual\(i,", plan)


@pytest.mark.parametrize(
    "spec",
    [
        FINE_GRID,
        ISLAND_GRID,
        *(GridSpec(0, 0, 100, srid) for srid in (27700, 2154, 2056)),
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, rough_dir, explain, configure, spec
):
    configure({"spark.sql.adaptive.enabled": "false"})
    measure_names = [f"measure_{k}" for k in range(8)]
    cells = build_fine_pyramid(spark, rough_dir, "pop").selectExpr(
        "i", "j", *(f"pop + {k} AS measure_{k}" for k in range(8))
    )
    levels = build_pyramid(cells, spec, FINE_ZOOMS, sum_measures(*measure_names))
    for tiles in (
        mvt_tiles(levels, spec, measure_names, "grid"),
        geojson_tiles(levels, spec, measure_names),
    ):
        assert (
            max(
                map(
                    int,
                    re.findall(r"maxMethodCodeSize:(\d+)", explain(tiles, "codegen")),
                )
            )
            < 8000
        )


@pytest.mark.parametrize("share_out", [apportion, apportion_summed])
def test_skewed_zone_triggers_aqe_skew_join(spark, explain, configure, share_out):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    cells = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS idk", "sqrt(id) AS ind_c"
    )
    zones = spark.range(1000).selectExpr("id AS idk", "10D AS ind_r", "5D AS men")
    count_df = share_out(
        cells, zones, ApportionmentRule(shares={"men": "men"})
    ).selectExpr("count(men)")
    assert count_df.collect() == [(60_000,)] and "skew=true" in explain(count_df)
