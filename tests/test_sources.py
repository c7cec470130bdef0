"""Sources and sinks: each writer/reader pair round-trips."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from forkcast import schemas
from forkcast.functions import refs
from forkcast.operators import submissions as subs
from forkcast.plans import storage
from forkcast.plans.inputs import curated
from forkcast.sources import csv_files, json_lines, model_store, submission_files, text_lines
from forkcast.streaming import aggregates
from tests.conftest import assert_same_rows


def _folder():
    return tempfile.mkdtemp(prefix="forkcast-src-")


def test_text_roundtrip_and_quarantine(spark, tables_dir):
    master = curated(spark, tables_dir).master
    out = _folder() + "/lines"
    text_lines.write_lines(master, out)
    # Damaged lines made up for this test.
    spark.createDataFrame([("[a,b]",), ("[u,x" + ",y" * 13 + "]",), ("",)], "value string").write.mode(
        "append"
    ).text(out)
    good, bad = text_lines.read_lines(spark, out)
    assert good.exceptAll(master).count() == 0 and master.exceptAll(good).count() == 0
    assert bad.count() == 3


def test_csv_roundtrip_keeps_text_and_nulls(spark):
    # Made-up rows with quotes, commas, an empty string and nulls.
    rows = [
        (1, 4.5, "b1", 'Joe\'s "Diner", Inc', "1 Main, Unit 2", 36.1, -115.2, "07190", 12, 4.0, "Cafe"),
        (2, -1.25, "b2", None, "", None, None, None, None, None, None),
    ]
    df = spark.createDataFrame(rows, schemas.RECOMMENDATION)
    out = _folder() + "/csv"
    csv_files.write_csv(df, out, single_file=True)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    back = csv_files.read_csv(spark, out, schemas.RECOMMENDATION)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_lines_declared_schema(spark):
    folder = _folder()
    path = folder + "/venues.json"
    with open(path, "w") as fh:
        fh.write('{"business_id": "a", "postal_code": "07190", "hours": {"Monday": "9-5"}, "stars": 4.5}\n')
        fh.write("not json\n")
        fh.write('{"business_id": "b", "review_count": 3, "attributes": null}\n')
    rows = {r.business_id: r for r in json_lines.read_venue_json(spark, path).collect()}
    assert set(rows) == {"a", "b"}
    assert rows["a"].postal_code == "07190" and rows["b"].review_count == 3
    staged = json_lines.stage_json_lines(spark, path, schemas.RAW_VENUE, folder + "/staged")
    assert json_lines.line_counts(staged, "venues").first().bad_lines == 1


def test_json_reader_matches_table(spark, tables_dir, duck):
    out = _folder() + "/venues"
    json_lines.write_json_lines(spark.read.parquet(f"{tables_dir}/venues.parquet"), out)
    assert_same_rows(json_lines.read_venue_json(spark, out), duck, storage.READ_RAW_VENUE_JSON_SQL)


def test_model_save_load(spark, tables_dir):
    model = model_store.from_tables(spark, tables_dir).unambiguous()
    out = _folder() + "/model"
    model.save(out)
    loaded = model_store.load(spark, out)
    assert loaded.users.exceptAll(model.users).count() == 0
    assert model.venues.exceptAll(loaded.venues).count() == 0


def test_partitioned_layout_keeps_null_and_empty_apart(spark):
    # Made-up master rows whose postal codes include empty and null.
    master = spark.createDataFrame(
        [("u", 1, "b", 2, f"r{i}", 5.0, 0.0, 0.0, z, 1, 1.0, "Cafe", "n", "r", "a") for i, z in
         enumerate(["89109", "", None, "", "07190"])],
        schemas.MASTER,
    )
    out = _folder() + "/by_zip"
    storage.write_by_zip(master, out)
    counts = {r.postal_code: r.n for r in storage.read_by_zip(spark, out).groupBy("postal_code").agg(
        F.count("*").alias("n")).collect()}
    assert counts == {"89109": 1, "": 2, None: 1, "07190": 1}
    assert storage.read_by_zip(spark, out, "07190").count() == 1


def _rating_files(spark, folder, rows):
    df = spark.createDataFrame(
        rows, "batch_id bigint, line_no int, user_ref string, venue_ref string, rating string, submitted_at timestamp"
    )
    submission_files.deliver_ratings(df, folder)


def _lines(batch, n, dup=None):
    """Made-up rating lines for one batch; every third rating is not a number."""
    ts = datetime.datetime(2020, 1, 1)
    rows = [(batch, i, str(100 + i), str(200 + i), "4" if i % 3 else "five", ts) for i in range(1, n + 1)]
    if dup:
        rows.append(rows[dup - 1])
    return rows


def test_hourly_windows_match_batch_grouping(spark):
    root = _folder()
    base = datetime.datetime(2020, 1, 1, 8, 0, 0)
    # Made-up ratings over several hours, one batch per hour, plus a copy.
    rows = []
    for batch in range(6):
        for i in range(1, 5):
            ts = base + datetime.timedelta(hours=batch, minutes=10 * i)
            rows.append((batch, i, str(i), str(10 + i % 2), str(1 + (i + batch) % 5), ts))
    rows.append(rows[3])
    _rating_files(spark, root + "/files", rows)
    q = aggregates.start_hourly_venue_ratings(spark, root + "/files", root + "/out", root + "/ck", lateness="1 hour")
    q.awaitTermination()
    got = {(r.window_start, r.item): (r.n_ratings, r.mean_rating) for r in spark.read.parquet(root + "/out").collect()}
    lines = spark.createDataFrame(
        rows, "batch_id bigint, line_no int, user_ref string, venue_ref string, rating string, submitted_at timestamp"
    )
    want = {
        (r.window_start, r.item): (r.n_ratings, r.mean_rating)
        for r in aggregates.hourly_venue_ratings(subs.check_rating_lines(lines)).collect()
    }
    assert got
    # Every emitted window is exact; windows still open at the end are not emitted.
    assert all(want[k] == v for k, v in got.items())
    latest = max(k[0] for k in want)
    assert all(k in got for k in want if k[0] < latest - datetime.timedelta(hours=1))


def test_text_export_lines(spark, tables_dir, duck):
    assert_same_rows(storage.master_text_export(spark, tables_dir), duck, storage.MASTER_TEXT_EXPORT_SQL)


def test_partitioned_layout_counts(spark, tables_dir, duck):
    assert_same_rows(storage.master_by_zip_layout(spark, tables_dir), duck, storage.MASTER_BY_ZIP_LAYOUT_SQL)


def test_csv_export_keeps_text_intact(spark, tmp_path):
    """Made-up names with outer spaces, line breaks, quotes and commas."""
    rows = [(1, " Joe "), (2, "12 Main\nSuite 4"), (3, 'a "b", c'), (4, ""), (5, None), (6, "\ttab")]
    df = spark.createDataFrame(rows, "n int, name string")
    csv_files.write_csv(df, str(tmp_path / "out"), single_file=True)
    assert sorted(tuple(r) for r in csv_files.read_csv(spark, str(tmp_path / "out"), df.schema).collect()) == rows


def test_references_must_be_digits_to_the_end(spark):
    """Made-up references with stray line ends and tabs."""
    given = ["12", " 12 ", "12\n", "12\r", "\t7", "-5"]
    df = spark.createDataFrame([(i, text) for i, text in enumerate(given)], "i int, text string")
    found = df.select("i", refs.parse_ref(F.col("text")), refs.parse_rating(F.col("text"))).orderBy("i").collect()
    assert [r[1] for r in found] == [12, 12, None, None, None, -5]
    assert [r[2] for r in found] == [12.0, 12.0, None, None, None, -5.0]


def test_delivered_lines_keep_tabs(spark):
    """A made-up reference that a tab makes invalid stays invalid."""
    df = spark.sql("SELECT 1L AS batch_id, 1 AS line_no, '\t7' AS user_ref, '8' AS venue_ref, '5' AS rating, timestamp'2020-01-01' AS submitted_at")
    assert submission_files.rating_line_text(df).first()["value"].startswith("1,\t7,8,5,")


def test_json_lines_keep_every_object(spark, tmp_path):
    """Made-up lines: only single objects count, and a value of another type
    does not cost its row."""
    lines = [
        '{"business_id": "x", "review_count": 3.0, "stars": "4.5"}',
        '  {"business_id": "y", "review_count": 9007199254740993, "stars": [1]}',
        "{}",
        "",
        '[{"business_id": "x"}]',
        "[]",
        "5",
        '{"business_id": "z"} {"business_id": "w"}',
        '{"business_id": "z"},{"business_id": "w"}',
        '{"business_id": "cut',
    ]
    path = tmp_path / "venues.json"
    path.write_text("\n".join(lines))
    found = json_lines.read_json_lines(spark, str(path), schemas.RAW_VENUE).collect()
    good = [(r.business_id, r.review_count, r.stars) for r in found if r[json_lines.BAD_LINE] is None]
    assert good == [("x", 3, 4.5), ("y", 9007199254740993, None), (None, None, None)]
    assert [r[json_lines.BAD_LINE] for r in found if r[json_lines.BAD_LINE] is not None] == lines[4:]


def test_only_single_objects_are_json_lines(spark):
    # Made-up lines; all but the first and last hold more or less than one object.
    lines = ['{"business_id":"a"}', '{"business_id":"f"}]', '{"business_id":"g"}] trailing', '{"business_id":"h"},{}', '{"business_id":"i"} {}', "[]", "null", ' {"business_id":"b"} ']
    path = _folder() + "/lines"
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    assert sorted(r.business_id for r in json_lines.read_venue_json(spark, path).collect()) == ["a", "b"]
    assert json_lines.read_json_lines(spark, path, schemas.RAW_VENUE).where("_bad_line is not null").count() == 6
