"""CSV record parsing. The files are synthetic test data with deliberately malformed quoting."""

import csv
import io
import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quadrille.functions.text import split_csv
from quadrille.jobs.census_loading import build_census_grid, load_zone_folder
from quadrille.sinks.stored_table import StoredTable
from quadrille.sources import csv_records
from quadrille.sources.census_files import read_lines
from quadrille.sources.csv_records import propagate_quote_state, read_records

HEADER = "IDK,Label,ind_r,ind_srf,ind_age6,ind_age7,men_basr,men,men_coll,men_prop"


@pytest.fixture
def tiny_splits(configure):
    sizes = {
        "files.maxPartitionBytes": "150",
        "files.openCostInBytes": "0",
        "execution.arrow.maxRecordsPerBatch": "4",
    }
    configure({f"spark.sql.{name}": value for name, value in sizes.items()})


def write(directory, **files):
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / f"{name}.csv").write_bytes(text.encode())
    return str(directory)


def test_records_match_sequential_reader_across_split_boundaries(
    spark, tiny_splits, tmp_path
):
    rng, files, expected = random.Random(0), {}, []
    for name, line_ending in (("a", "\r\n"), ("b", "\n")):
        rows = [
            [
                "".join(rng.choices(['"', "\n", "\r\n", ",", "é", "x"], k=k))
                for k in (n % 2, 5)
            ]
            for n in range(70)
        ]
        buffer = io.StringIO(newline="")
        csv.writer(buffer, lineterminator=line_ending).writerows(
            [*rows[:40], ["over several splits\n" * 30], [], *rows[40:]]
        )
        files[name], first_line = buffer.getvalue().removesuffix("\r\n"), 1
        reader = csv.reader(re.findall(r"[^\n]*\n|[^\n]+", files[name]))
        for record_no, fields in enumerate(reader, 1):
            expected.append((name, record_no, first_line, fields or [""]))
            first_line = reader.line_num + 1
    input_dir = write(tmp_path, **files)
    assert spark.read.text(input_dir).rdd.getNumPartitions() > 15
    records_df = read_records(spark, input_dir)
    actual = records_df.select(
        "file_name", "record_no", "line_no", split_csv(records_df["line"]), "line_id"
    ).collect()
    assert sorted((row[0][-5], *row[1:4]) for row in actual) == expected
    assert len({row.line_id for row in actual}) == len(actual)


def test_stray_or_unclosed_quote_affects_only_its_own_line(
    spark, tiny_splits, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 200)
    unquoted = [f"plain,{n}" for n in range(30)]
    records = [
        'a,5" pipe',
        'b,"never closed',
        *unquoted,
        'c,"two\nlines"',
        'd,"too long',
        *unquoted,
        'ends"',
    ]
    records += ['e,"cut', "f,g"]
    actual = (
        read_records(spark, write(tmp_path, a="\n".join(records)))
        .select("line_no", "line")
        .collect()
    )
    assert [line for _, line in sorted(actual)] == records


@given(st.booleans(), st.lists(st.tuples(st.booleans(), st.booleans()), min_size=1))
def test_quote_state_prefix_scan_matches_sequential_scan(initial_state, transitions):
    states = [initial_state]
    for transition in transitions:
        states.append(transition[states[-1]])
    assert (
        propagate_quote_state(initial_state, *np.array(transitions).T).tolist()
        == states[1:]
    )


def test_load_zone_folder_casts_types_and_quarantines_invalid_records(spark, tmp_path):
    standard_csv = f'{HEADER}\r\nz1,"Le\nBourg, ""haut""",1.5,x,"",,1,2,3,4\r\n\r\nz2,"too\nfew"\r\n'
    files = {"a": standard_csv, "b": HEADER.lower(), "c +é": 'men,idk\n7,"z\n3"\n'}
    records_df = load_zone_folder(spark, write(tmp_path / "in", **files), str(tmp_path))
    assert sorted(records_df.collect()) == [
        (
            "a.csv",
            2,
            2,
            "ok",
            "z1",
            'Le\nBourg, "haut"',
            1.5,
            None,
            None,
            None,
            1,
            2,
            3,
            4,
        ),
        ("a.csv", 3, 4, "field_count", *[None] * 10),
        ("a.csv", 4, 5, "field_count", *[None] * 10),
        ("c +é.csv", 2, 2, "ok", "z\n3", *[None] * 6, 7, None, None),
    ]
    zones_df = spark.read.parquet(str(tmp_path / "zones"))
    quarantine_df = StoredTable(spark, str(tmp_path / "quarantine")).read()
    assert [dict(zones_df.dtypes)[name] for name in ("label", "ind_r", "men")] == [
        "string",
        "double",
        "bigint",
    ]
    assert zones_df.count() == 2 and sorted(
        row[2:] for row in quarantine_df.collect()
    ) == [
        (4, "", "field_count"),
        (5, 'z2,"too\nfew"', "field_count"),
    ]


def test_multiline_zone_records_are_apportioned_to_cells(spark, tmp_path):
    cells_df = read_lines(
        spark, write(tmp_path / "cells", a="LAEA200M_N1E2,x,z1,3,1\n")
    )
    zones_df = read_records(
        spark, write(tmp_path / "zones", a=f'{HEADER}\nz1,"a\nb",6,100,1,1,1,1,1,1\n')
    )
    grid_df, rejected_df = build_census_grid(cells_df, zones_df)
    assert grid_df.select("pop", "rev").collect() == [(3, 50)] and rejected_df.isEmpty()
