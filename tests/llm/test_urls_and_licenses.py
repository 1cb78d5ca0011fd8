import random
import re

from tests.llm.helpers import ODD_TEXTS, documents
from tostador.llm import license_scan, url_filter

RULES = [("com", "/", "allow"), ("a.com", "/x", "block"), ("w.a.com", "/x/", "allow"), ("net", "", "block"), ("a.com", "/y", "allow"), ("a.com", "/y", "block")]
URLS = [None, "", "no scheme", "http://", "HTTP://W.A.com/x/1?q#f", "x://a.com/xyz", "x://a.com", "x://ba.com/x", "x://a.com/x/",
        "x://c.w.a.com/x/", "x://net?/x", "x://a.net#", "x://u://a.com/", "x://a.com/y", "x://É.net/é", "x://com", "x://com/"]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.split(r"[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts_match_a_plain_loop(spark):
    rng = random.Random(2)
    urls = URLS + ["x://" + "".join(rng.choices(["a", ".", "com", "net", "w", "/", "x", "?"], k=8)) for _ in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = url_filter.judge_urls(pages, rules).collect()
    assert {r.page_id: tuple(r)[1:] for r in rows} == {k: plain_verdict(u) for k, u in enumerate(urls)}
    assert url_filter.judge_urls(pages, rules.where("false")).where("verdict != 'allow'").count() == 0
    assert url_filter.judge_urls(pages.where("false"), rules).count() == 0


def plain_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(k, label) for label, phrase in license_scan.PHRASES.items() for p in [phrase.split()]
             for k in range(len(words)) if words[k : k + len(p)] == p]
    starts = [k for k, _ in found]
    labels = ",".join(sorted({label for _, label in found}))
    return len(words), len(found), min(starts, default=None), max(starts, default=None), labels


def plain_blocks(text):
    def words(part):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", part.lower())

    yield from map(words, re.split(r"\n|[.!?]\s", text))
    longest = max(len(notice.split()) for _, notice in license_scan.NOTICES)
    for sentence in re.split(r"\n\s*\n|[.!?]\s", text):
        held = words(sentence) if "\n" in sentence else []
        yield from (held[k : k + 2 * longest] for k in range(0, len(held), longest))


def plain_notices(text):
    labels, best = set(), 0
    for own in map(set, plain_blocks(text or "")):
        found = [(label, own & words, len(own & words) / len(words))
                 for label, notice in license_scan.NOTICES for words in [set(notice.split())]]
        found = [match for match in found if match[2] >= 0.8]
        for label, shared, share in found:
            if not any(shared < other or shared == other and share < more for _, other, more in found):
                labels.add(label)
                best = max(best, share)
    return labels, best


def test_licenses_match_a_plain_scan(spark):
    rng = random.Random(4)
    parts = [*license_scan.PHRASES.values(), *(n for _, n in license_scan.NOTICES), "of", "the", "gnu", "é", "cc", "by", "nc"]
    texts = [rng.choice(["", "Zz "]) + rng.choice([" ", ", ", "\n", ". "]).join(rng.choices(parts, k=rng.randint(1, 6))) for _ in range(200)]
    texts += ODD_TEXTS + ["CC BY-NC CC BY NC", "Licensed under the GNU General Public License, version 3.", "cc by nc " * 3]
    rows = {r.doc_id: r for r in license_scan.licenses(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        row, base, (labels, best) = rows[k], plain_places(text), plain_notices(text)
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == base, text
        assert row.labels == ",".join(sorted(labels | set(filter(None, base[4].split(","))))), text
        assert abs(row.score - (1 if base[1] else best)) < 1e-9
    assert license_scan.licenses(documents(spark, texts).where("false")).count() == 0


def test_wrapped_notices_are_found(spark):
    texts = [
        " * Redistribution and use in source and binary forms, with or\n * without modification, are permitted provided that",
        "# This file is licensed under the GNU General\n# Public License, version 2 or later",
        "This Source Code Form is subject to the terms of the Mozilla\r\nPublic License, v. 2.0. If a copy of the MPL was not",
        "word " * 45 + "licensed\nunder the\nGNU General\nPublic License\nversion 3 " + "word " * 45,
        "licensed under the GNU\n\nGeneral Public License version",
        "licensed under the GNU\n" + "word\n" * 40 + "General Public License version",
    ]
    found = {r.doc_id: r.labels for r in license_scan.licenses(documents(spark, texts)).collect()}
    assert found == {0: "bsd", 1: "gpl", 2: "mpl-2", 3: "gpl", 4: "", 5: ""}


def test_notices_that_differ_in_a_word_are_told_apart(spark):
    gpl, lgpl = "Licensed under the GNU General Public License", "Licensed under the GNU Lesser General Public License"
    both = "Released under the MIT license, or licensed under CC BY-NC 4.0"
    texts = [gpl, f"{gpl}, version 3", lgpl, f"{lgpl}, version 2.1", f"{gpl}, version 2\n\n{lgpl}, version 3", both]
    found = {r.doc_id: r.labels for r in license_scan.licenses(documents(spark, texts)).collect()}
    assert found == {0: "gpl", 1: "gpl", 2: "lgpl", 3: "lgpl", 4: "gpl,lgpl", 5: "cc-by-nc,mit"}
