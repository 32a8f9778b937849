import io
import os
import tarfile

import pytest

from chatlens.operators.turns import split_turns
from chatlens.plans import exports
from chatlens.sources import archives, sinks
from chatlens.sources.lines import read_lines
from tests.helpers import bag

# Made-up export records for the test.
ID = "5b288de8-2d3f-418b-ba2f-deba23d57198"
OTHER = "6b288de8-2d3f-418b-ba2f-deba23d57198"
GOOD = f"{ID}\t2016-05-03 14:22:10+00\tClaims\tAna\t[User (B)]# hi �\r"


def _save(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def _archive(path, members):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with tarfile.open(path, "w:gz") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))


def test_plain_and_packed_files_load_alike(spark, scratch):
    # Deliberately malformed: a byte FF before each line, a cut-off character at the end of one.
    data = b"".join(b"\xff" + line.encode() + b"\n" for line in [GOOD, "-- note --", GOOD])[:-1] + b"\xe2\x82\n"
    _save(f"{scratch}/in/a b+c/one.tsv", data)
    _archive(f"{scratch}/in/packed.tar.gz", {"a b+c/one.tsv": data, "two.tsv": data})
    got = exports.load_export_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert len(got) == 4 and {r.chat for r in got} == {"[User (B)]# hi �\r"}
    rejected = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted(map(tuple, rejected)) == [("a b+c/one.tsv", 2, "field_count"), ("two.tsv", 2, "field_count")]


def test_archives_with_equally_named_files_all_load(spark, scratch):
    def record(agent):
        return f"{ID}\t2016-05-03 14:22:10+00\tClaims\t{agent}\t[User (B)]# hi\nbroken\n".encode()
    for year in ("2016", "2017"):
        _archive(f"{scratch}/in/{year}/transcripts.tsv.tar.gz", {"transcripts.tsv": record(year)})
    for name in ("a", "b", "copy of b"):
        _archive(f"{scratch}/in/{name}.tar.gz", {"./transcripts.tsv": record(name[-1])})
    _save(f"{scratch}/in/transcripts.tsv", record("plain"))
    _save(f"{scratch}/in/2017/transcripts.tsv", record("2017"))
    got = exports.load_export_files(spark, f"{scratch}/in", f"{scratch}/out").collect()
    assert sorted(r.agent for r in got) == ["2016", "2017", "a", "b", "plain"]
    rejected = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    assert sorted(r.path for r in rejected) == ["2016/transcripts.tsv", "2017/transcripts.tsv", "a.tar.gz/transcripts.tsv",
                                                "b.tar.gz/transcripts.tsv", "transcripts.tsv"]


def test_lines_of_a_file_in_several_splits_are_numbered(spark, scratch):
    lines = [f"line {i} " + "x" * (i % 50) for i in range(5000)]
    _save(f"{scratch}/big.txt", "\n".join(lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        df = read_lines(spark, f"{scratch}/big.txt")
        assert spark.read.text(f"{scratch}/big.txt").rdd.getNumPartitions() > 3
        assert sorted((r.line_no, r.line) for r in df.collect()) == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_reload_leaves_nothing_of_the_old_relations(spark, scratch):
    schema = "id string, date timestamp, department string, agent string, chat string"
    old = spark.createDataFrame([(ID, None, None, "Old", "[User (B)]# old one [Agent (C)]# old two"), (OTHER, None, None, "Old", "[User (B)]# gone")], schema)
    lexicon = spark.createDataFrame([], "token string, pos string, lemma string")
    gazetteer = spark.createDataFrame([], "phrase string, tag string")
    lines = spark.createDataFrame([("f", 1, GOOD), ("f", 2, GOOD), ("f", 3, "broken")], "path string, line_no bigint, line string")
    exports.build_relations(spark, scratch, old, lexicon, gazetteer)
    assert exports.relation(spark, scratch, "turns").count() == 3
    for _ in range(2):
        turns = exports.reload_relations(spark, scratch, lines, lexicon, gazetteer)
        assert bag(turns.collect()) == bag(split_turns(exports.relation(spark, scratch, "transcripts")).collect()) and turns.count() == 2
        assert [r.name for r in exports.relation(spark, scratch, "agents").collect()] == ["Ana"]
        assert {r.doc_id for r in exports.relation(spark, scratch, "sentences").collect()} == {f"{ID}_1"}


def test_archives_are_read_as_streams(spark, scratch, monkeypatch):
    """A large file and odd bytes, with an Arrow batch of three lines at a time."""
    big = b"".join(b"%d \r%s\n" % (i, b"x\0y" * (i % 400)) for i in range(20000))
    _archive(f"{scratch}/in/a b+c.tar.gz", {"empty": b"", "big.tsv": big, "end": b"no newline"})
    _archive(f"{scratch}/in/other.tar.gz", {"mark": b"\xef\xbb\xbfone\n\n\ntwo"})
    monkeypatch.setattr("chatlens.sources.archives._PORTION", 1000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        got = archives.unpack_archives(spark, f"{scratch}/in")
        assert "content" not in got._jdf.queryExecution().toString()
        rows = sorted((r.archive.rsplit("/", 1)[1], r.path, r.line_no, r.line) for r in got.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = [("a b+c.tar.gz", "big.tsv", i, line) for i, line in enumerate(big.decode().split("\n")[:-1], 1)]
    want += [("a b+c.tar.gz", "end", 1, "no newline")] + [("other.tar.gz", "mark", i, x) for i, x in enumerate(["one", "", "", "two"], 1)]
    assert rows == want


def test_cut_off_archive_is_an_error(spark, scratch):
    _archive(f"{scratch}/whole.tar.gz", {"a.tsv": os.urandom(50000)})
    with open(f"{scratch}/whole.tar.gz", "rb") as f:
        _save(f"{scratch}/in/cut.tar.gz", f.read()[:20000])
    with pytest.raises(Exception):
        archives.unpack_archives(spark, f"{scratch}/in").collect()


@pytest.mark.parametrize("stopped", ["transcripts", "turns", "sentences", None])
def test_stopped_builds_are_finished(spark, scratch, stopped):
    schema = "id string, date timestamp, department string, agent string, chat string"
    transcripts = spark.createDataFrame([(ID, None, None, "Ana", "[User (B)]# one [Agent (C)]# two")] * 2 + [(OTHER, None, None, None, None)], schema)
    lexicon, gazetteer = spark.createDataFrame([], "token string, pos string, lemma string"), spark.createDataFrame([], "phrase string, tag string")
    names = ["transcripts", "agents", "turns", "sentences"]
    whole = exports.resume_relations(spark, f"{scratch}/whole", transcripts, lexicon, gazetteer).collect()
    assert [tuple(r) for r in whole] == [("transcripts", "built", 3), ("agents", "built", 2), ("turns", "built", 4), ("sentences", "built", 4)]
    for name in names:
        table = spark.read.parquet(sinks.finished(spark, f"{scratch}/whole/{name}"))
        # A write that is stopped leaves some of its rows and no mark of success.
        rest = table.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false") if name == stopped else table.write
        rest.parquet(f"{scratch}/cut/{name}")
    actions = {r.relation: r.action for r in exports.resume_relations(spark, f"{scratch}/cut", transcripts, lexicon, gazetteer).collect()}
    rebuilt = {"transcripts": names, "turns": ["turns", "sentences"], "sentences": ["sentences"], None: []}[stopped]
    assert actions == {n: "built" if n in rebuilt else "kept" for n in names}
    for name in names:
        tables = [spark.read.parquet(sinks.finished(spark, f"{scratch}/{root}/{name}")) for root in ("whole", "cut")]
        assert bag(tables[0].collect()) == bag(tables[1].collect())
    assert {r.action for r in exports.resume_relations(spark, f"{scratch}/cut", transcripts, lexicon, gazetteer).collect()} == {"kept"}


def test_do_builds_again_after_a_stopped_write(spark, scratch):
    df = spark.range(5)
    df.limit(2).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/t")
    assert sinks.materialize(df, f"{scratch}/t", "do").count() == 5
    assert sinks.materialize(spark.range(9), f"{scratch}/t", "do").count() == 5


def test_relations_are_built_in_many_splits(spark, scratch):
    """Many small files of made-up chats; one split or two more than cores would leave most cores idle at the end."""
    schema = "id string, date timestamp, department string, agent string, chat string"
    cores = spark.sparkContext.defaultParallelism
    rows = [(ID, None, None, "Ana", f"[User (B)]# message {i} \n[Agent (C)]# answer {i}") for i in range(40 * cores)]
    spark.createDataFrame(rows, schema).repartition(8 * cores).write.parquet(f"{scratch}/in")
    lexicon, gazetteer = spark.createDataFrame([], "token string, pos string, lemma string"), spark.createDataFrame([], "phrase string, tag string")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        exports.build_relations(spark, f"{scratch}/out", spark.read.parquet(f"{scratch}/in"), lexicon, gazetteer)
        turns = exports.relation(spark, f"{scratch}/out", "turns")
        assert len(turns.inputFiles()) >= 4 * cores and turns.count() == 80 * cores
        assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
