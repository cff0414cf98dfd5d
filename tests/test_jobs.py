import glob
import os
import tempfile

import pytest

from contrail.plans import jobs
from contrail.plans import line_queries as lq
from contrail.plans import text_queries as tq
from contrail.sources.flight_csv import read_flights
from contrail.sources.text import read_numbered_lines


def write_files(spark, table, folder):
    """Writes a lines table back out as the text files it came from."""
    rows = spark.read.parquet(table).orderBy("src_file", "line_no").collect()
    files = {}
    for r in rows:
        files.setdefault(r.src_file, []).append(r.value)
    for name, lines in files.items():
        path = os.path.join(folder, name.replace("/", "_"))
        with open(path, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    return files


@pytest.fixture(scope="module")
def csv_dir(spark, sf_small):
    d = tempfile.mkdtemp(prefix="csv-")
    write_files(spark, f"{sf_small}/flight_csv_lines.parquet", d)
    return d


@pytest.fixture(scope="module")
def text_dir(spark, sf_small):
    d = tempfile.mkdtemp(prefix="txt-")
    write_files(spark, f"{sf_small}/speech_lines.parquet", d)
    return d


def test_numbered_lines_round_trip(spark, sf_small, csv_dir):
    got = {(os.path.basename(r.src_file), r.line_no): r.value for r in read_numbered_lines(spark, csv_dir).collect()}
    src = spark.read.parquet(f"{sf_small}/flight_csv_lines.parquet").collect()
    # the text reader strips a CR before the LF, as it ends lines at CR, LF or CRLF
    want = {(r.src_file.replace("/", "_"), r.line_no): r.value.rstrip("\r") for r in src}
    assert got == want


def test_word_count_job_layout(spark, sf_small, text_dir):
    out = tempfile.mkdtemp(prefix="wc-") + "/out"
    jobs.word_count_job(spark, text_dir, out)
    want = {r.word: (r.n, r.bucket) for r in tq.word_count_job(spark, sf_small).collect()}
    seen = {}
    buckets = sorted(os.listdir(out))
    assert [b for b in buckets if b.startswith("bucket=")] == [f"bucket={i}" for i in range(5)]
    for b in range(5):
        lines = []
        for f in sorted(glob.glob(f"{out}/bucket={b}/part-*")):
            lines += open(f, encoding="utf-8").read().splitlines()
        words = [ln.split("\t")[0] for ln in lines]
        assert words == sorted(words, key=lambda w: w.encode("utf-8"))
        for ln in lines:
            w, n = ln.rsplit("\t", 1)
            seen[w] = (int(n), b)
    assert seen == want
    with pytest.raises(Exception):
        jobs.word_count_job(spark, text_dir, out)  # an existing output folder is refused


def test_second_token_job_writes_minus_one(spark, text_dir):
    out = tempfile.mkdtemp(prefix="wc2-") + "/out"
    counts = jobs.word_count_job(spark, text_dir, out, tokens="second")
    if counts.where("bucket = -1").count():
        assert os.path.isdir(f"{out}/bucket=-1")


def test_every_letter_gets_an_output(spark, tmp_dir):
    with open(f"{tmp_dir}/in.txt", "w") as fh:
        fh.write("only one\n")
    jobs.word_count_job(spark, f"{tmp_dir}/in.txt", f"{tmp_dir}/out")
    outputs = {b: "".join(open(f).read() for f in glob.glob(f"{tmp_dir}/out/bucket={b}/part-*")) for b in range(5)}
    assert outputs == {0: "", 1: "", 2: "one\t1\nonly\t1\n", 3: "", 4: ""}
    assert all(glob.glob(f"{tmp_dir}/out/bucket={b}/part-*") for b in range(5))


def test_monthly_report_job_shards(spark, sf_small, csv_dir):
    out = tempfile.mkdtemp(prefix="mr-") + "/out"
    jobs.monthly_report_job(spark, csv_dir, out)
    want = {r.AirlineID: (r.report, r.shard) for r in lq.monthly_report(spark, sf_small).collect()}
    got = {}
    assert {d for d in os.listdir(out) if d.startswith("shard=")} == {f"shard={k}" for k in range(11)}
    for d in os.listdir(out):
        if not d.startswith("shard="):
            continue
        shard = int(d.split("=")[1])
        parts = sorted(glob.glob(f"{out}/{d}/part-*"))
        assert len(parts) == 1
        lines = open(parts[0]).read().splitlines()
        ids = [ln.split("\t")[0] for ln in lines]
        assert ids == sorted(ids)
        for ln in lines:
            got[ln.split("\t")[0]] = (ln, shard)
    assert got == want


def test_two_leg_jobs(spark, sf_small, csv_dir):
    out = tempfile.mkdtemp(prefix="tl-")
    want = lq.two_leg_delay_from_lines(spark, sf_small).collect()[0]
    jobs.two_leg_summary_job(spark, csv_dir, f"{out}/summary")
    line = "".join(open(f).read() for f in glob.glob(f"{out}/summary/part-*")).strip()
    assert line == f"{want.label}\t{want.summary}"
    # files with headers, junk and bad fields: both readers keep the same records
    jobs.two_leg_delay_job(spark, csv_dir, f"{out}/csv", f"{out}/rejected")
    accepted = lq.parse_flight_lines(spark, sf_small)
    flights = read_flights(spark, csv_dir)
    assert flights.exceptAll(accepted.select(*flights.columns)).isEmpty() and flights.count() == accepted.count()
    assert spark.read.parquet(f"{out}/rejected").count() + flights.count() == spark.read.text(csv_dir).count()
    row = "".join(open(f).read() for f in glob.glob(f"{out}/csv/part-*")).strip().split(",")
    assert int(row[0]) == want.n and float(row[1]) == want.total_delay


def test_parse_job_splits_every_line(spark, sf_small, csv_dir):
    out = tempfile.mkdtemp(prefix="pj-")
    table = jobs.parse_job(spark, csv_dir, f"{out}/t", f"{out}/q")
    rejected = spark.read.parquet(f"{out}/q")
    total = spark.read.parquet(f"{sf_small}/flight_csv_lines.parquet").count()
    assert table.count() + rejected.count() == total
    assert table.count() == lq.parse_flight_lines(spark, sf_small).count()


def test_keyed_monthly_job_writes_snapshot(spark, sf_small):
    from contrail.plans import keyed_queries as kq

    out = tempfile.mkdtemp(prefix="km-") + "/snap"
    got = jobs.keyed_monthly_job(spark, f"{sf_small}/flight_cells.parquet", f"{sf_small}/airline_month_means.parquet", out)
    want = kq.monthly_from_keyed_table(spark, sf_small)
    assert sorted(map(tuple, got.drop("written_at").collect())) == sorted(map(tuple, want.drop("written_at").collect()))
    assert os.path.isdir(out)


def test_numbered_lines_across_many_splits(spark, tmp_dir):
    # made-up text; small split size forces every file into several blocks
    lines = [f"line {i} " + "x" * (i % 37) for i in range(3000)]
    for name in ("a.txt", "b.txt"):
        with open(os.path.join(tmp_dir, name), "w") as fh:
            fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_numbered_lines(spark, tmp_dir)
        assert spark.read.text(tmp_dir).rdd.getNumPartitions() > 10
        got = {(os.path.basename(r.src_file), r.line_no): r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {(n, i + 1): v for n in ("a.txt", "b.txt") for i, v in enumerate(lines)}
    assert got == want
