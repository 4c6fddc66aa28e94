"""Source files as tables. All lines in the small cases are made up for the tests."""

import csv
from collections import Counter, defaultdict

from batchwise.operators.imports import LOAN_COLUMNS, LOAN_HEADERS, loan_file_headers, parse_loans, parse_ratings, parse_titles
from batchwise.plans.imports import import_loan_files, import_rating_files
from batchwise.sources.text_files import text_lines


def test_loan_files_equal_a_csv_reader(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    files = defaultdict(list)
    for feed, file_id, line in spark.read.parquet(f"{root}/source_lines.parquet").orderBy("line_no").select("feed", "file_id", "line").collect():
        if feed in LOAN_HEADERS:
            files[feed, file_id].append(line)
    expected = Counter()
    for (feed, _), lines in files.items():
        header, *rows = [next(csv.reader([x])) for x in lines if x.strip()]
        for row in rows:
            record = dict(zip(header, row, strict=False))
            values = [record.get(LOAN_HEADERS[feed].get(c)) or None for c in LOAN_COLUMNS]
            expected["accepted" if feed == "loans" else "rejected", *values] += 1
    assert len(expected) > 100
    assert Counter(map(tuple, import_loan_files(spark, root).collect())) == expected


def test_csv_files_on_disk(spark, tmp_path):
    names = list(LOAN_HEADERS["loan_rejects"].values())
    (tmp_path / "a.csv").write_text(",".join(["Extra", *names]) + '\n,100,"a ""big"", new car",3%,"",< 1 year,surplus\n  \n,200,5" pipe\n')
    (tmp_path / "b.csv").write_text(",".join(names[1:]) + "\nx,1%,NY,n/a\n")
    lines = text_lines(spark, str(tmp_path), "loan_rejects")
    headers = loan_file_headers(lines)
    found = parse_loans(lines, headers).select("loan_amnt", "title", "DTI", "addr_state", "emp_length", "term").collect()
    assert sorted(map(tuple, found)) == [("100", 'a "big", new car', "3%", None, "< 1 year", None), ("200", '5" pipe', None, None, None, None)]
    refused = headers.where("size(missing) > 0").select("file_id", "missing").collect()
    assert [(r.file_id.rsplit("/", 1)[1], r.missing) for r in refused] == [("b.csv", ["Amount Requested"])]


def test_rating_lines(spark):
    lines = ["1\t2\t3.5\t99", " 9000000000 ,-2, +4 ,x", "1,2", "1,2,n/a", "99999999999999999999,1,1", "1,2\t3", " \t", ""]
    df = spark.createDataFrame([("ratings", 1, n, line) for n, line in enumerate(lines)], "feed string, file_id long, line_no long, line string")
    got = {r.line_no: (r.user_id, r.item_id, r.rating) for r in parse_ratings(df).collect()}
    assert {n: v for n, v in got.items() if None not in v} == {0: (1, 2, 3.5), 1: (9000000000, -2, 4.0)}
    assert {n for n, v in got.items() if None in v} == {2, 3, 4, 5}


def test_unreadable_ratings_are_written_apart(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    n = import_rating_files(spark, root, scratch).count()
    apart = spark.read.parquet(f"{scratch}/unreadable_lines")
    lines = spark.read.parquet(f"{root}/source_lines.parquet").where("feed = 'ratings' and line rlike '[^\\\\s]'").count()
    assert apart.columns == ["file_id", "line_no", "line"] and apart.count() > 0 and n + apart.count() == lines


def test_title_files_with_invalid_bytes(spark, tmp_path):
    (tmp_path / "titles").write_bytes(b'1|Caf\xe9 (1999)|x\n2:: "Q" a|b ::Drama|War\n2|Aa\nx|No id\n3| \t\n\n4\n')
    found = parse_titles(text_lines(spark, str(tmp_path), "titles"))
    assert dict(map(tuple, found.collect())) == {1: "Caf� (1999)", 2: "Aa"}
