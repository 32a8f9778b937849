import io
import os
import tarfile

from chatlens.operators.turns import split_turns
from chatlens.plans.incremental import incremental_turns
from chatlens.sources.archives import unpack_archives
from chatlens.sources.batches import append_batch
from tests.helpers import bag

SCHEMA = "id string, date timestamp, department string, agent string, chat string"
# Made-up transcripts for the test.
ROWS = [("a", None, "C", "x", "[User (B)]# one [Agent (C)]# two"), ("a", None, "C", "x", "[User (B)]# again"),
        ("b", None, "C", "y", "[Agent (C)]# hi"), ("c", None, None, None, "no turns"),
        ("d", None, "C", "z", "[User (D)]# d1 [User (D)]# d2")]


def test_incremental_turns_resume(spark, scratch):
    t = spark.createDataFrame(ROWS, SCHEMA)
    want = bag(split_turns(t).collect())
    root = f"{scratch}/turns"
    append_batch(spark, root, split_turns(t.where("id = 'a'")))
    split_turns(t.where("id = 'b'")).write.parquet(f"{root}/data/stopped-run")
    got = incremental_turns(spark, t, root)
    assert bag(got.collect()) == want
    assert bag(incremental_turns(spark, t, root).collect()) == want


def test_incremental_turns_complete_any_subset(spark, scratch):
    t = spark.createDataFrame([*ROWS, (None, None, None, None, "[User (E)]# null id"), ROWS[0]], SCHEMA)
    whole = split_turns(t)
    root = f"{scratch}/turns"
    append_batch(spark, root, spark.createDataFrame([r for i, r in enumerate(sorted(whole.collect(), key=str)) if i % 3], whole.schema))
    for _ in range(2):
        assert bag(incremental_turns(spark, t, root).collect()) == bag(whole.collect())


def test_unpack_archives_round_trip(spark, scratch):
    folder = f"{scratch}/archives"
    os.makedirs(folder)
    files = {"exports/a.tsv": ["", "x\ty", "z"], "exports/b.tsv": ["only"]}
    for i, (name, lines) in enumerate(files.items()):
        data = ("\n".join(lines) + "\n").encode()
        with tarfile.open(f"{folder}/{i}.tar.gz", "w:gz") as tar:
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    before = sorted(os.listdir(folder))
    got = sorted((r.path, r.line_no, r.line) for r in unpack_archives(spark, folder).collect())
    want = sorted((p, i + 1, line) for p, ls in files.items() for i, line in enumerate(ls))
    assert got == want and sorted(os.listdir(folder)) == before
