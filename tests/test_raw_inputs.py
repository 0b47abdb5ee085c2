"""Check CSV and request body parsing against Python's standard library parsers."""

import csv
import io
import random
from collections import Counter

from tests import awkward_rows, brute_force, made_up
from tests.comparing import sorted_rows
from tonewatch.jobs import preparation
from tonewatch.sources import comment_csv, requests

# Synthetic cases: a 25,001-field record, a label with a quoted CR, and quotes in unquoted fields.
UPLOADS = [
    *awkward_rows.UPLOADS,
    "Content,Label\n"
    + "x," * 25_000
    + '1\nx,"1\r"\r\n5" disk,1\n"a\n\n\r\nb",0\ndisk 5",1\n',
]


def expected_records(texts):
    return Counter(
        (file_id, record_no, *record)
        for file_id, text in enumerate(texts, start=1)
        for record_no, record in enumerate(brute_force.parse_csv_records(text), start=1)
    )


def count_records(records_df):
    return Counter(sorted_rows(records_df.drop("added_at")))


def make_uploads_df(spark, texts):
    rows = [
        (n, "upload.csv", made_up.timestamp_at(0), text)
        for n, text in enumerate(texts, start=1)
    ]
    return made_up.make_df(spark, "comment_files", rows)


def read_as_files(spark, texts, directory):
    for index, text in enumerate(texts):
        (directory / f"upload {index} 100%.csv").write_bytes(
            text.encode(errors="surrogateescape")
        )
    return comment_csv.read_records(spark, str(directory))


def test_parses_stored_uploads(spark):
    assert count_records(
        comment_csv.parse_uploads(make_uploads_df(spark, UPLOADS))
    ) == expected_records(UPLOADS)


def test_parses_csv_files(spark, tmp_path):
    assert count_records(read_as_files(spark, UPLOADS, tmp_path)) == expected_records(
        UPLOADS
    )


def test_handles_input_splits_starting_inside_quoted_fields(spark, tmp_path):
    rng, buffer = random.Random(2), io.StringIO()
    random_texts = (
        "".join(rng.choices('ab,"\r\n', k=rng.choice([3, 30, 900]))) for _ in range(60)
    )
    csv.writer(buffer).writerows(
        [("Content", "Label"), *((text, 1) for text in random_texts)]
    )
    texts = [
        buffer.getvalue(),
        'Content,Label\n"' + "line\n" * 400 + '",0\n' + "plain,1\n" * 300,
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 700)
    assert count_records(read_as_files(session, texts, tmp_path)) == expected_records(
        texts
    )


def test_malformed_upload_does_not_affect_other_uploads(spark, tmp_path):
    # The first upload and the third file are deliberately corrupted.
    texts = ['Content,Label\n"never closed,1\nx,0', "Content,Label\nfine,1"]
    upload_records_df = comment_csv.parse_uploads(make_uploads_df(spark, texts))
    file_records_df = read_as_files(
        spark, [*texts, '\x00\udcff\n"\udcc3\x00,\n'], tmp_path
    )
    for records_df in (upload_records_df, file_records_df):
        assert list(count_records(records_df.filter("file_id = 2"))) == [
            (2, 1, "fine", 1, "ok")
        ]
    assert (
        sorted_rows(file_records_df.filter("file_id != 2").select("status"))
        == [("bad_shape",)] * 2
    )


def test_field_with_many_escaped_quotes_is_not_truncated(spark):
    text = 'Content,Label\n"' + 'a""' * 200_000 + '",1'
    assert (
        comment_csv.parse_uploads(make_uploads_df(spark, [text])).first().content
        == 'a"' * 200_000
    )


def test_reingestion_overwrites_table_and_quarantine(spark, tmp_path):
    for text in ("Content,Label\nold,1\nbad,2", "Content,Label\nnew,0"):
        records_df = comment_csv.parse_uploads(make_uploads_df(spark, [text]))
        preparation.ingest_records(records_df, str(tmp_path))
    output_df = spark.read.parquet(str(tmp_path / "records"))
    assert sorted_rows(output_df.select("content", "outcome")) == [("new", "accepted")]


def test_csv_export_round_trips_in_spark_and_python(spark, tmp_path):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices('a,"\\\r\n #\t', k=rng.randint(1, 6))) for _ in range(3000)
    ]
    rows = [(text, n % 2) for n, text in enumerate(awkward_rows.TEXTS + random_texts)]
    comments_df = made_up.make_df(
        spark, "content string, label int", [*rows, ("stray", 2)]
    )
    preparation.export_csv(made_up.make_comments_df(spark, 5), str(tmp_path))
    exported_df = preparation.export_csv(comments_df, str(tmp_path))

    expected = Counter((text or None, label) for text, label in rows)
    assert Counter(brute_force.read_csv_folder(tmp_path / "export")) == expected
    assert Counter(sorted_rows(exported_df)) == expected
    assert exported_df.count() == len(rows)


def test_request_body_parsing_matches_python(spark):
    nested_body = '{"text": "a", "deep": ' + "[" * 200 + "]" * 200 + "}"
    # Synthetic cases: valid JSON that the JVM parser cannot handle, plus malformed variants.
    edge_cases = [
        '{"text":{"a":{"k":1,"k":2}},"text":"x"}',
        '{"text":{"a":{"k":1,"k":2}}}',
        '{"text":"é\\ud83d\\ude42","n":' + "7" * 1200 + "}",
        '{"text":"x","deep":' + "[" * 1200 + "]" * 1200 + "}",
        '{"text":"x","' + "k" * 60_000 + '":1}',
    ]
    edge_cases += [
        body[:-1] + bad_suffix
        for body in edge_cases
        for bad_suffix in (",}", ',"n":NaN}', "} x")
    ]
    bodies = [
        *awkward_rows.BODIES,
        *edge_cases,
        nested_body,
        '{"text": "a", "seal": 1' + "0" * 40 + "}",
    ]
    requests_df = made_up.make_df(
        spark, "request_id bigint, body string", list(enumerate(bodies))
    )
    parsed_rows = requests.parse_bodies(requests_df).orderBy("request_id").collect()
    for body, row in zip(bodies, parsed_rows, strict=True):
        assert (row.status, row.content) == brute_force.parse_body(body), body
        assert row.body == (None if row.status == "ok" else body)
