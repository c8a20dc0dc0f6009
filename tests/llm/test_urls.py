"""Tests for URL classification. All URLs are fictitious."""

import pytest

from runlake.llm.queries import URL_RULES, url_verdicts
from runlake.llm.urls import ALLOW, BLOCK, Rule, TreeSettings, classify_urls
from tests.llm.support import prose, read_sample_rows, table
from tests.support.build import LARGE_SCALE_CONF, settings
from tests.support.compare import assert_same_rows, collect_sorted_tuples


def run_judge_urls(spark, pages, labels=(), **options):
    pages = table(spark, pages, "page_id long, url string")
    return classify_urls(
        pages, table(spark, labels, "url string, is_good boolean"), **options
    )


@pytest.mark.parametrize("session_settings", [{}, LARGE_SCALE_CONF])
def test_templates_aggregate_labels_and_classify_unseen_urls(spark, session_settings):
    site = "https://a.test"
    labels = [
        (f"{site}/{branch}/{n}.html", n % 10 > 0)
        for branch in ("de", "en", "fr")
        for n in range(20)
    ]
    labels += [
        (f"{site}/tag/{prose(n, 2).replace(' ', '-')}", n == 0) for n in range(19)
    ]
    # Too few distinct labeled URLs to block this branch; duplicates do not count.
    labels += [(f"{site}/shop/{n}", False if n < 2 else None) for n in range(8)] * 50
    labels += [("https://b.test/tag/x", None)]
    cases = {
        f"{site}/en/999?q=1": ("/{fr,...}/{number}", ALLOW),
        f"{site}/de/2024-01-02/": ("/{fr,...}/{number}", ALLOW),
        f"{site}/tag/unseen": ("/tag/*", BLOCK),
        f"{site}/shop/77": ("/shop/{number}", ALLOW),
        f"{site}/about/0a1b2c3d4e5f6a7b": ("/*/{id}", ALLOW),
        f"{site}/a/b/c/d/e": ("/*/*/*/**", ALLOW),
        "https://b.test/tag/unseen": ("/*/*", ALLOW),
        site: ("/", ALLOW),
    }
    with settings(spark, session_settings):
        result = collect_sorted_tuples(
            run_judge_urls(
                spark, enumerate(cases), labels, settings=TreeSettings(depth=3)
            )
        )
    assert [(template, verdict) for *_, verdict, template, _ in result] == list(
        cases.values()
    )
    assert result[2][-1] == pytest.approx((1 + 10 * 55 / 81) / (19 + 10))


def test_low_quality_sibling_branches_are_merged_and_blocked(spark):
    # Individually, each of the three low-quality branches has too few labels to outweigh the host's high prior.
    labels = [(f"https://a.test/news/{n}", True) for n in range(200)]
    labels += [
        (f"https://a.test/{branch}/{n}", n < 2)
        for branch in ("ads", "bets", "loans")
        for n in range(10)
    ]
    pages = enumerate(
        f"https://a.test/{branch}/999" for branch in ("news", "ads", "bets", "loans")
    )
    result = collect_sorted_tuples(
        run_judge_urls(spark, pages, labels), "page_id", "template", "verdict"
    )
    assert result == [
        (0, "/news/{number}", ALLOW),
        *((n, "/{loans,...}/{number}", BLOCK) for n in (1, 2, 3)),
    ]


def test_branches_with_long_common_prefix_are_classified_separately(spark):
    prefix_by_site = {"https://a.test": "/x" * 6, "https://b.test": "/y" * 300}
    labels, cases = [], {}
    for site, prefix in prefix_by_site.items():
        labels += [
            (f"{site}{prefix}/{'news' if n < 60 else 'ads'}/{n}", n < 60)
            for n in range(80)
        ]
        cases |= {
            f"{site}{prefix}/news/999": (f"{prefix}/news/{{number}}", ALLOW),
            f"{site}{prefix}/ads/999": (f"{prefix}/ads/{{number}}", BLOCK),
            f"{site}{prefix}/rare/and/long": (f"{prefix}/*/**", ALLOW),
            f"{site}{prefix}": (prefix, ALLOW),
        }
    result = collect_sorted_tuples(run_judge_urls(spark, enumerate(cases), labels))
    assert [(template, verdict) for *_, verdict, template, _ in result] == list(
        cases.values()
    )


def test_applies_rules_and_handles_edge_case_rows(spark):
    long_path = "/x" * 50_000
    cases = [
        (
            (1, "HTTP://WWW.Example.NET/en/É?x#y"),
            ("www.example.net", "/en/É", "example.net/en/", ALLOW),
        ),
        ((2, "http://notexample.net/en/"), ("notexample.net", "/en/", "net/", BLOCK)),
        ((3, "http://example.net/EN/"), ("example.net", "/EN/", "net/", BLOCK)),
        ((4, "http://example.net?to=http://org/fr/"), ("example.net", "", None, ALLOW)),
        ((5, "http://example.com:80/de/"), ("example.com:80", "/de/", None, ALLOW)),
        ((6, "x://org/fr/\n"), ("org", "/fr/\n", "org/fr/", ALLOW)),
        *[((7, "http://tie.test/"), ("tie.test", "/", "tie.test/", BLOCK))] * 2,
        ((8, f"http://É.test{long_path}"), ("É.test", long_path, None, ALLOW)),
        *(((None, url), ("", "", None, ALLOW)) for url in (None, "", "example.net/")),
    ]
    rules = [*URL_RULES, Rule(ALLOW, "tie.test"), Rule(BLOCK, "tie.test")]
    result = run_judge_urls(
        spark, [row for row, _ in cases], rules=rules, settings=TreeSettings(depth=2)
    )
    assert_same_rows(
        result.drop("template").collect(),
        [(row[0], *expected, 1.0) for row, expected in cases],
    )
    assert run_judge_urls(spark, []).count() == 0


def test_query_classifies_every_sample_page(spark, sample_dir):
    result = url_verdicts(spark, sample_dir).collect()
    assert sorted(row.page_id for row in result) == sorted(
        row["page_id"] for row in read_sample_rows(sample_dir, "pages")
    )
    for row in result:
        matching_rules = [
            r
            for r in URL_RULES
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        model_fallback = (None, BLOCK if row.purity < 0.5 else ALLOW)
        assert (row.rule, row.verdict) == (
            (rule.host + rule.path, rule.verdict) if rule else model_fallback
        )
    assert len({row.purity for row in result}) > 10
