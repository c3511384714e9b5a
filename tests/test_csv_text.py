"""Free text that runs over several lines of a CSV file."""

from tablelab.sources.csv import read_csv

TEXTS = ["a\r\nb", "a\rb", "\n", "\r", 'say "so"', '"', "a,b", "end\\", '\\"', " both ends \t", "NA", "\xa0é中😀", "long\n" * 200_000]


def quoted(text):
    return '"' + text.replace('"', '""') + '"'


def test_quoted_text_comes_back_unchanged(spark, tmp_path):
    for part in (0, 1):
        lines = [f"{i},{quoted(t)},{i:03d}\n" for i, t in enumerate(TEXTS) if i % 2 == part]
        (tmp_path / f"{part}.csv").write_bytes(("id,text,code\n" + "".join(lines) + f"{90 + part},,007\n").encode())
    want = {i: (t, f"{i:03d}") for i, t in enumerate(TEXTS)} | {90: (None, "007"), 91: (None, "007")}
    schema = spark.createDataFrame([], "id bigint, text string, code string").schema
    for types in ({"schema": schema}, {"cast_to": schema}):
        table = read_csv(spark, str(tmp_path), multi_line=True, **types)
        assert table.schema == schema and {r.id: (r.text, r.code) for r in table.collect()} == want
