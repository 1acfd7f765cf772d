"""JSON payloads and CSV fields that only look right. All values are made up."""

from absentia.session import new_output_dir
from absentia.sources.csv import read_csv_table
from absentia.sources.requests import parse_requests, rejected_requests


def test_only_whole_json_objects_count(spark):
    good = ['{"goals": 1}', ' {"goals": 1, "goals": 2}\n', "{}"]
    bad = ['{"goals": 1} trailing', '{"goals": 1},{"goals": 2}', '{"goals": 1}]', '{"goals": 1}}', "[1]", "7", "", None, '{"goals": ']
    rows = [(i, p) for i, p in enumerate(good + bad)]
    df = spark.createDataFrame(rows, "request_id bigint, payload string")
    parsed = {r.request_id: r.goals for r in parse_requests(df, keep=("request_id",)).collect()}
    assert parsed == {0: 1.0, 1: 2.0, 2: 0.0}
    assert rejected_requests(df, keep=("request_id",)).count() == len(bad)


def test_csv_numbers(spark):
    fields = ["12", "12.0", "9007199254740993", "5d", "7f", "1.5", "n/a", "-3"]
    folder = new_output_dir(spark, "csv")
    rows = "\n".join(["whole,real", *[f"{x},{x}" for x in fields]])
    spark.createDataFrame([(rows,)], "value string").coalesce(1).write.text(folder)
    got = read_csv_table(spark, folder, (("real", "double"), ("whole", "bigint"))).collect()
    assert [r.whole for r in got] == [12, 12, 9007199254740993, None, None, None, None, -3]
    assert [r.real for r in got] == [12.0, 12.0, 9007199254740992.0, None, None, 1.5, None, -3.0]
