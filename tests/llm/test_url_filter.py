"""Tests for URL filtering rules and path templates."""

import pyarrow as pa

from outskirts.llm.queries import URL_RULES
from outskirts.llm.url_filter import Rule, TemplateSettings, classify_urls
from tests.llm.texts import with_conflicting_columns


def run_url_filter(spark, rows, columns, *args):
    urls, bad_labels = zip(*rows)
    data = {
        "page_id": range(len(rows)),
        "url": urls,
        "bad": pa.array(bad_labels, pa.bool_()),
    }
    result = classify_urls(
        with_conflicting_columns(spark.createDataFrame(pa.table(data))), *args
    )
    return list(
        zip(*result.toArrow().sort_by("page_id").select(columns).to_pydict().values())
    )


def slug(n):
    return "".join(chr(ord("g") + int(digit)) for digit in str(n))


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "http://A.Example.NET/en/?q=/de/#f": (
            "a.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/\n://org/fr/": ("net", "/\n://org/fr/", "net/", "block"),
        "http://example.net?x=/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://Ünet/a#b?c": ("Ünet", "/a", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://org/fr/"
        + "a1/" * 50_000: ("org", "/fr/" + "a1/" * 50_000, "org/fr/", "allow"),
    }
    rows = [(url, None) for url in expected] * 2
    columns = ["host", "path", "rule", "verdict"]
    settings = TemplateSettings(max_depth=1)
    assert (
        run_url_filter(spark, rows, columns, URL_RULES, settings)
        == list(expected.values()) * 2
    )


def test_templates_generalise_merge_and_block_unlabelled_pages(session):
    def generate_cases(pattern, n_pages, is_bad, template, verdict, label_interval=2):
        for n in range(1, n_pages + 1):
            label = None if n % label_interval else is_bad
            yield (pattern.format(n=n, slug=slug(n)), label), (template, verdict)

    cases = [
        *generate_cases("http://a.test/tag/{slug}", 120, True, "/tag/*", "block"),
        *generate_cases("http://a.test/news/{slug}", 120, False, "/news/*", "allow"),
        *generate_cases("http://a.test/item/{n}.html", 30, True, "/*/#.html", "block"),
        *generate_cases("http://a.test/offer/{n}.html", 30, True, "/*/#.html", "block"),
        *generate_cases(
            "http://a.test/unseen/{n}.html", 30, None, "/unseen/#.html", "allow"
        ),
        *generate_cases(
            "http://a.test/once/{n:08x}-abcd",
            9,
            True,
            "/once/#",
            "allow",
            label_interval=9,
        ),
        *generate_cases(
            "http://a.test/very/deep/{slug}/x", 18, True, "/very/deep/**", "block"
        ),
        *generate_cases("http://b.test/tag/{slug}", 300, False, "/tag/*", "allow"),
        *generate_cases("http://a.test/tag/kept-by-rule", 1, None, "/tag/*", "allow"),
    ]
    rows, expected = zip(*cases)
    rules = [Rule("allow", "a.test", "/tag/kept")]
    settings = TemplateSettings(max_depth=2)
    assert run_url_filter(
        session, rows, ["template", "verdict"], rules, settings
    ) == list(expected)
