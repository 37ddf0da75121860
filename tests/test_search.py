"""Answers to many searches at once against a comparison of every filter with every employee. All names are made up."""

import re
import unicodedata
from collections import Counter

import pytest

from paytide import Payroll, jobs
from paytide.operators.search import search_results
from paytide.session import Materializer
from paytide.sources.tables import read_table
from tests.conftest import data_dir


def fold(text):
    return "".join(c.lower() for c in unicodedata.normalize("NFD", text) if unicodedata.category(c) != "Mn")


def by_hand(requests, active):
    for request, text in requests:
        text = (text or "").strip(" ")
        if not text:
            yield request, None, "all", None, len(active)
            continue
        kind = "doc" if text.isascii() and text.isdigit() else "name"
        if kind == "doc":
            found = [(doc, True) for doc, _ in active if text in doc]
        else:
            found = [(doc, text in name) for doc, name in active if name is not None and fold(text) in fold(name)]
        yield from ((request, doc, kind, exact, len(found)) for doc, exact in found)
        if not found:
            yield request, None, "none", None, 0


def test_odd_filters(spark):
    people = [("123456789", "José  Álvarez_%"), ("223456780", "JOSE alvarez"), ("300000001", "İpek Straße"), ("300000002", None), ("4", "김철수"), ("5", "a\\b[c]"), ("6", ""), ("7", "Gone")]
    filters = [None, "", "  ", " josé ", "jose", "JOSÉ  Á", "é", "\u0301", "e\u0301", "%", "_", "_%", "[c]", "\\", "0000", "3", "12345678", "9999", "１２", "ipek s", "STRASSE", "ß",
               "철", "\t", "z", "jose", " a ", "alvarez alvarez", "12 3"]
    employees = spark.createDataFrame([(*p, p[1] != "Gone") for p in people], "doc string, full_name string, is_active boolean")
    requests = spark.createDataFrame([*enumerate(filters)], "request_id long, filter_text string")
    got = search_results(requests, employees, Materializer(spark)).collect()
    assert Counter(map(tuple, got)) == Counter(by_hand(enumerate(filters), people[:-1]))
    nobody = search_results(requests, employees.limit(0), Materializer(spark)).collect()
    assert {(r.matched_on, r.found) for r in nobody} == {("all", 0), ("none", 0)} and len(nobody) == len(filters)


def test_parts_stay_distributed(spark, capsys):
    """The parts of all names outnumber the employees many times; each task keeps its share of the filters instead."""
    employees = spark.createDataFrame([("1", "Made Up", True)], "doc string, full_name string, is_active boolean")
    requests = spark.createDataFrame([(1, "made")], "request_id long, filter_text string")
    store, plans = Materializer(spark), {}

    def noted(df, name):
        df.explain()
        plans[name] = capsys.readouterr().out
        return store(df, name)

    search_results(requests, employees, noted).explain()
    assert re.search(r"ShuffledHashJoin \[matched_on#\d+, part#\d+\].*BuildRight", plans["search-matches"])
    assert re.search(r"ShuffledHashJoin \[filter#\d+, _salt#\d+\].*BuildRight", capsys.readouterr().out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_all_searches_and_their_log(spark, tmp_path, folder):
    folder, log = data_dir(folder), str(tmp_path / "log")
    p, requests = Payroll.from_path(spark, folder), read_table(spark, folder, "search_requests")
    got = [tuple(r) for r in jobs.search_results(spark, folder, log).collect()]
    asked = [(r.request_id, r.filter_text) for r in requests.collect()]
    assert Counter(got) == Counter(by_hand(asked, [(r.doc, r.full_name) for r in p.employee_list().collect()]))
    text = next(t for _, t in asked if t and t.strip(" "))
    jobs.search_results(spark, folder, log)
    logged = lambda: [r.filter_text for r in spark.read.parquet(log).collect()]
    assert sorted(logged()) == sorted(t.strip(" ") for _, t in asked if t and t.strip(" "))
    for filter_text, username in ((text, "made.up"), (" ", None)):
        found = {r.doc for r in jobs.employee_search(spark, folder, filter_text, log, username).collect()}
        assert found == {doc for request, doc, _, exact, _ in got if exact and dict(asked)[request] == text} or filter_text == " "
    assert len(logged()) == 1 + sum(1 for _, t in asked if t and t.strip(" "))
