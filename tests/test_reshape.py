import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.reshape import cast_columns, pivot_multi
from strata.plans import profiles
from strata.streaming.ingest import read_bronze


def test_pivot_multi_matches_brute_force(spark):
    # Made-up localised texts: one type in three locales, a repeated
    # locale row, and a vehicle without a type.
    rows = [(1, "V1", "de-DE", "Auto", "Kombi"),
            (1, "V1", "en-US", "Car", "Wagon"),
            (1, "V1", "fr-FR", "Voiture", None),
            (1, "V1", "fr-FR", "Voiture B", "Break"),
            (2, "V2", None, None, None)]
    df = spark.createDataFrame(rows, "id INT, vin STRING, culture_code STRING, "
                                     "description STRING, model_body STRING")
    df = df.withColumn("_rank", F.struct("description", "model_body"))
    wide = pivot_multi(df, ["id", "vin"], "culture_code",
                       ["description", "model_body"],
                       ["en-US", "de-DE", "fr-FR"], order="_rank")
    got = {r.id: r.asDict() for r in wide.collect()}
    assert len(wide.columns) == 8
    assert got[1]["de-DE_description_translated"] == "Auto"
    assert got[1]["en-US_model_body_translated"] == "Wagon"
    assert got[1]["fr-FR_description_translated"] == "Voiture"
    # Each column takes its first text, so two rows of a locale may mix.
    assert got[1]["fr-FR_model_body_translated"] == "Break"
    assert all(v is None for k, v in got[2].items() if k not in ("id", "vin"))


def test_cast_columns_by_map(spark):
    df = spark.createDataFrame([(" 12 ", "1.5", "x"), ("n/a", " 2 ", "y")],
                               "a STRING, b STRING, c STRING")
    out = cast_columns(df, {"a": "bigint", "b": "double"}).collect()
    assert [(r.a, r.b, r.c) for r in out] == [(12, 1.5, "x"), (None, 2.0, "y")]
    assert cast_columns(df, {}) is df


def test_profile_batch_and_stream_forms_agree(spark, small, scratch):
    src = profiles.profiles(spark, small)
    folder = f"{scratch}/landing"
    profiles.land_profiles(src, folder)
    profiles.raw_stream(spark, folder, f"{scratch}/bronze", f"{scratch}/state",
                        src.schema)
    stream = read_bronze(spark, f"{scratch}/bronze", src.columns)
    batch = profiles.raw_batch(spark, folder).select(*src.columns)

    def bag(df):
        return sorted(map(repr, df.collect()))
    assert bag(stream) == bag(batch) == bag(src)


def test_profiles_in_several_folders_are_all_read(spark, small, scratch,
                                                  monkeypatch):
    from strata.sources import landing
    src = profiles.profiles(spark, small)
    monkeypatch.setattr(profiles, "FOLDER_FILES", src.count() // 3)
    profiles.land_profiles(src, f"{scratch}/landing")
    assert len(landing.subfolders(f"{scratch}/landing")) > 2
    batch = profiles.raw_batch(spark, f"{scratch}/landing").select(*src.columns)
    assert sorted(map(repr, batch.collect())) == sorted(
        map(repr, src.collect()))


def test_a_profile_may_span_several_lines(spark, scratch):
    """One object a file, however it is laid out (made up for this test)."""
    os.makedirs(f"{scratch}/landing")
    for name, text in (("a.json", '{\n  "name": "Ann",\n  "sex": "F"\n}\n'),
                       ("b.json", '{"name": "Bo", "sex": null}')):
        with open(f"{scratch}/landing/{name}", "w") as out:
            out.write(text)
    schema = T._parse_datatype_string(
        "name STRING, sex STRING, file_name STRING")
    profiles.raw_stream(spark, f"{scratch}/landing", f"{scratch}/bronze",
                        f"{scratch}/state", schema)
    assert sorted(map(tuple, read_bronze(
        spark, f"{scratch}/bronze", schema.fieldNames()).collect())) == [
            ("Ann", "F", "a.json"), ("Bo", None, "b.json")]


def test_the_profile_stream_keeps_no_record_of_each_file(spark, small, scratch):
    """Its source logs parts of many files, so the driver's work stays small."""
    src = profiles.profiles(spark, small)
    profiles.land_profiles(src, f"{scratch}/landing")
    profiles.raw_stream(spark, f"{scratch}/landing", f"{scratch}/bronze",
                        f"{scratch}/state", src.schema)
    log = spark.read.text(f"{scratch}/state/checkpoint/sources/0")
    assert log.where("value like '{%'").count() == 1 < src.count()


def test_a_backlog_of_profiles_is_read_in_bounded_micro_batches(
        spark, small, scratch, monkeypatch):
    src = profiles.profiles(spark, small)
    monkeypatch.setattr(profiles, "FILES_PER_BATCH", src.count() // 2 + 1)
    profiles.land_profiles(src, f"{scratch}/landing")
    profiles.raw_stream(spark, f"{scratch}/landing", f"{scratch}/bronze",
                        f"{scratch}/state", src.schema)
    assert len([f for f in os.listdir(f"{scratch}/bronze")
                if f.startswith("batch_id=")]) == 2
    assert read_bronze(spark, f"{scratch}/bronze").count() == src.count()


def test_hinted_ingestion_bounds_its_micro_batches(spark, small, monkeypatch):
    n = profiles.profiles(spark, small).count()
    monkeypatch.setattr(profiles, "FILES_PER_BATCH", n // 2 + 1)
    bronze = profiles.profiles_ingest_hinted(spark, small)
    assert len({os.path.dirname(f) for f in bronze.inputFiles()}) == 2
    assert bronze.count() == n
