"""Address rules against a plain test of every rule on every address."""

import random

from streamkeel.llm.url_rules import judge_urls


def plain(host, path, rules):
    fits = []
    for verdict, rule in rules:
        name, _, start = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + start):
            fits.append((len(rule), rule, verdict))
    return max(fits)[1:] if fits else (None, "allow")


def test_random_addresses(spark):
    """Made-up hosts of few different labels, empty ones among them, so that most rules fit somewhere."""
    draw = random.Random(2)

    def host(most):
        return ".".join(draw.choice(["a", "b", "ab", ""]) for _ in range(draw.randint(1, most)))

    def path():
        return "/" + "".join(draw.choice("x/") for _ in range(draw.randint(0, 3)))

    # Rules of equal length that both fit would leave the answer open; one per length and last label can't.
    rules = {}
    for _ in range(60):
        name, start = host(3), path()
        if name and not name.startswith("."):
            rules.setdefault((len(name + start), name[-1]), (draw.choice(["allow", "block"]), name + start))
    rules = list(rules.values())
    addresses = [(i, host(6), path()) for i in range(3_000)]
    pages = spark.createDataFrame([(i, f"http://{name}{start}") for i, name, start in addresses], "page_id long, url string")
    found = {row["page_id"]: (row["rule"], row["verdict"]) for row in judge_urls(pages, rules).collect()}
    assert found == {i: plain(name, start, rules) for i, name, start in addresses}
    assert len({rule for rule, _ in found.values()}) > 8


def test_a_host_of_very_many_labels(spark):
    pages = spark.createDataFrame([(1, "http://" + "x." * 500_000 + "example.com/en/1")], "page_id long, url string")
    row = judge_urls(pages, [("block", "example.com/en/"), ("allow", "com/")]).first()
    assert (row["rule"], row["verdict"]) == ("example.com/en/", "block")
