"""Places of companies, learned from companies whose place is known."""

from pyspark.sql import functions as F

from chatlens.plans.knowledge import company_places_job, company_places_of


def test_companies_that_lose_their_place_get_it_back(spark, data_root, scratch):
    folder = f"{data_root}/sf0.1"
    companies = spark.read.parquet(f"{folder}/companies.parquet")
    name = F.lower(F.trim("company"))
    lost = F.pmod(F.crc32(name.cast("binary")), F.lit(5)) == 1
    right = {r.name: r.place for r in companies.where(lost).where("trim(place) <> ''").select(name.alias("name"), F.lower(F.trim("place")).alias("place")).collect()}
    cut = companies.withColumn("place", F.when(~lost, F.col("place")))
    best: dict = {}
    for r in company_places_of(cut, spark.read.parquet(f"{folder}/field_notes.parquet"), scratch).collect():
        assert 0 <= r.probability <= 1
        best.setdefault(r.company, []).append(r)
    asked = {c: rows for c, rows in best.items() if any(r.place == right.get(c) and r.n_notes >= 5 for r in rows)}
    found = sum(max(rows, key=lambda r: r.probability).place == right[c] for c, rows in asked.items())
    assert len(asked) > 20 and found >= 0.8 * len(asked)
    held_out = spark.read.parquet(f"{scratch}/accuracy").first()
    assert held_out.n_companies > 20 and held_out.n_correct >= 0.7 * held_out.n_companies


def test_names_are_found_as_whole_words_without_overlap(spark, scratch):
    # Made-up companies and notes.
    companies = spark.createDataFrame([(1, " Elm Roofs", "Ash"), (2, "oak", None), (3, "Oak ", ""), (4, "Ash Hill", None), (5, " ", "Elm"), (6, "York", "York"), (7, "Bay", None)],
                                      "company_id long, company string, place string")
    notes = spark.createDataFrame([(1, "OAK is based in Ash."), (2, "Oak went to ASH. Then Elm Roofs came from Elm."), (3, "Oak went to Ash"), (4, "Oakley in Ashton"),
                                   (5, "Ash Hill is in Elm, York"), (6, None), (7, "")], "note_id long, note string")
    got = {(r.company, r.place): r.n_notes for r in company_places_of(companies, notes, scratch).collect()}
    assert got == {("oak", "ash"): 3, ("oak", "elm"): 1, ("ash hill", "elm"): 1}


def test_job_is_repeatable(spark, tables):
    runs = [sorted(map(tuple, company_places_job(spark, tables).collect())) for _ in range(2)]
    assert runs[0] and runs[0] == runs[1]
