"""Test that a parallel CSV read returns the same rows, in order, as a single-task read."""

import csv
import random

import pytest

from leadwise.errors import InputError
from leadwise.sources import csv_records
from leadwise.sources.csv_files import read_csv_text, read_numbered_csv
from leadwise.sources.erp import ErpExport
from tests.support import collect_sorted_tuples

TINY_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "200",
    "spark.sql.files.openCostInBytes": "0",
}

# Synthetic field values. Some look like complete records, and the last spans several splits.
CELLS = [
    "",
    "007",
    "螺絲",
    '"',
    ",",
    "a\nb",
    "\n\n",
    'x,"y"\n1,2,3\n"',
    "a\r\nb",
    "1,2,3\n" * 120,
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_records_across_split_boundaries(
    spark, tmp_path, with_settings, line_end
):
    rng, expected = random.Random(len(line_end)), []
    for name, count in (("a", 45), ("b", 0), ("c", 6)):
        records = [rng.choices(CELLS, [9] * 9 + [2], k=3) for _ in range(count)]
        expected += [tuple(cell or None for cell in record) for record in records]
        with open(
            tmp_path / f"{name}.csv", "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["a", "b.1", "c"], *records]
            )
    with with_settings(TINY_SPLIT_CONF):
        df = read_numbered_csv(spark, str(tmp_path), "line_no")
    assert df.columns == ["line_no", "a", "b.1", "c"]
    assert collect_sorted_tuples(df) == [
        (line_no, *record) for line_no, record in enumerate(expected, start=1)
    ]


def test_reads_large_file_with_irregular_quoting_in_parallel(
    spark, tmp_path, with_settings, monkeypatch
):
    body = '1,3/4" bolt\n\n2,"two\n\nlines"\n3, "padded\n#4,5" x 6"\n,\n' * 40
    (file := tmp_path / "items.csv").write_text(
        f'id,"item\nname"\n{body}5,last', "utf-8"
    )
    single_task_df = read_csv_text(spark, str(file))
    split_counts = []
    original_materialize = csv_records.materialize

    def materialize_spy(df, label):
        materialized_df = original_materialize(df, label)
        split_counts.append(materialized_df.select("split_start").distinct().count())
        return materialized_df

    monkeypatch.setattr(csv_records, "materialize", materialize_spy)
    with with_settings(TINY_SPLIT_CONF):
        numbered_df = read_numbered_csv(spark, str(file), "n")
        text_df = read_csv_text(spark, str(file))
    assert [row[1:] for row in collect_sorted_tuples(numbered_df)] == list(
        map(tuple, single_task_df.collect())
    )
    assert text_df.columns == single_task_df.columns and collect_sorted_tuples(
        text_df
    ) == collect_sorted_tuples(single_task_df)
    assert len(split_counts) == 4 and min(split_counts) > 10


def test_rejects_unterminated_quoted_field(spark, tmp_path):
    (file := tmp_path / "cut.csv").write_text('a,b\n1,"the export stopped\nhere')
    with pytest.raises(InputError, match="cut.csv ends inside a quoted field"):
        read_numbered_csv(spark, str(file), "n")


def test_field_count_mismatch_reports_total_and_first_bad_record(spark, tmp_path):
    (file := tmp_path / "ragged.csv").write_text(
        'a,b\n1,"two\nlines"\n2,\n3,x,y\n4,z\n5\n'
    )
    with pytest.raises(
        InputError, match="2 records .* don't have 2 fields; the first is number 3"
    ):
        read_numbered_csv(spark, str(file), "n")


def test_generates_sequential_row_ids_across_files(spark, tmp_path):
    (folder := tmp_path / "old exports" / "item_master.csv").mkdir(parents=True)
    for name, on_hand in (("2.csv", 9), ("1.csv", 4)):
        (folder / name).write_bytes(
            f"item_id,item_attr,on_hand\rE1,P,{on_hand}\r".encode()
        )
    erp = ErpExport(spark, str(folder.parent))
    assert collect_sorted_tuples(erp.current("item_master"), "row_id", "on_hand") == [
        (2, 9)
    ]
    assert not erp.has_lasting_ids("item_master")
