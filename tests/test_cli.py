"""The command line on small made-up input files."""

import os

import pytest

from loglens.cli import main


def read_parts(folder):
    return "".join(open(os.path.join(folder, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(folder)) if f.startswith("part-"))


@pytest.fixture()
def inputs(scratch):
    log = os.path.join(scratch, "log.txt")
    lookup = os.path.join(scratch, "lookup.csv")
    with open(log, "w", newline="") as f:
        f.write('a.example - - [01/Jan/2024:00:00:00 +0000] "GET /x HTTP/1.1" 200 10\r\n'
                'b.example - - [01/Jan/2024:00:00:00 +0000] "GET /y HTTP/1.1" 200 10\r\n'
                'b.example "-"\r\n')
    with open(lookup, "w", newline="") as f:
        f.write("a.example,United States\r\nb.example,Korea, Republic of\r\n")
    return log, lookup


def test_report_by_any_name_and_no_overwrite(spark, scratch, inputs):
    log, lookup = inputs
    out = os.path.join(scratch, "out")
    assert main(["REQUESTCOUNTPERCOUNTRY", out, "--log", log, "--lookup", lookup]) == 0
    assert read_parts(out) == "Korea, Republic of\t2\nUnited States\t1\n"
    with pytest.raises(Exception):
        main(["requests-per-country", out, "--log", log, "--lookup", lookup])


def test_url_report_quarantines_unreadable_lines(spark, scratch, inputs):
    log, lookup = inputs
    out, bad = os.path.join(scratch, "urls"), os.path.join(scratch, "bad")
    assert main(["urls_per_country", out, "--log", log, "--lookup", lookup, "--quarantine", bad]) == 0
    assert read_parts(out) == "Korea, Republic of\t/y\t1\nUnited States\t/x\t1\n"
    assert read_parts(bad).split("\t", 1)[1] == 'b.example "-"\n'
    other = os.path.join(scratch, "other")
    with pytest.raises(Exception):
        main(["urls_per_country", out, "--log", log, "--lookup", lookup, "--quarantine", other])
    assert not os.path.exists(other)


def test_job_over_tables(spark, scratch, small_dir):
    out = os.path.join(scratch, "status")
    assert main(["Status_Counts", out, "--tables", small_dir]) == 0
    lines = read_parts(out).splitlines()
    assert lines and all(len(x.split("\t")) == 2 for x in lines)
