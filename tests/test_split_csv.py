import csv
import random
from collections import Counter

import pytest

from aerosent.sources.csv import read_posts_csv


@pytest.fixture()
def small_ranges(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "700")
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_that_cross_ranges_are_read_whole(spark, scratch, small_ranges, line_end):
    draw = random.Random(3)
    parts = ["a", "late, again", '"', "\n", "\r\n", "\n\n", "é漢", " ", "1"]
    want = Counter()
    for name in ("one", "two"):
        rows = [(i, "".join(draw.choices(parts, k=draw.choice([0, 1, 5, 40]))), draw.random()) for i in range(300)]
        rows[0] = (0, "first\n" * 400, 0.5)  # longer than several ranges
        rows[-1] = (299, "x\n,\"" * 500, 0.25)
        with open(f"{scratch}/{name}.csv", "w", newline="", encoding="utf-8") as out:
            writer = csv.writer(out, lineterminator=line_end)
            writer.writerows([("id", "text", "share"), *rows])
        want.update((i, text or None, share) for i, text, share in rows)
    df = read_posts_csv(spark, f"{scratch}/*.csv")
    assert dict(df.dtypes) == {"id": "int", "text": "string", "share": "double"}
    assert Counter(map(tuple, df.collect())) == want
    given = read_posts_csv(spark, f"{scratch}/*.csv", "id long, note string, share int")
    assert given.dtypes == [("id", "bigint"), ("note", "string"), ("share", "int")] and given.count() == 600


def test_inferred_types(spark, scratch):
    with open(f"{scratch}/types.csv", "w") as out:
        out.write("small,large,number,day,time,flag,mixed,none,a.b\n"
                  "1,1,1,2026-01-02,2026-01-02T03:04:05Z,true,1,,7\n\n"
                  "-2,5000000000,2.5e3,2026-01-03,2026-01-02 03:04:05.5,FALSE,x,,\n")
    df = read_posts_csv(spark, f"{scratch}/types.csv")
    assert [t for _, t in df.dtypes] == ["int", "bigint", "double", "date", "timestamp", "boolean", "string", "string", "int"]
    assert df.count() == 2 and df.columns[-1] == "a.b"
    with open(f"{scratch}/mixed.csv", "w") as out:
        out.write("a,b,c\n2026-01-02,1,1\n2026-01-02 03:04:05,true,2026-01-02\n")
    assert [t for _, t in read_posts_csv(spark, f"{scratch}/mixed.csv").dtypes] == ["timestamp", "string", "string"]


def test_file_with_a_header_only(spark, scratch):
    with open(f"{scratch}/empty.csv", "w") as out:
        out.write("id,text\n")
    df = read_posts_csv(spark, f"{scratch}/empty.csv")
    assert df.columns == ["id", "text"] and df.count() == 0
