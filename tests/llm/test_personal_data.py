import hashlib
import random
import re
import time

from shelfwatch.llm.personal_data import KINDS, document_personal_data, find_identifiers, find_personal_data

# Addresses, numbers and cards in this file are made up for the tests.


def luhn(digits):
    total = 0
    for i, x in enumerate(reversed(digits)):
        x = int(x) * (1 + i % 2)
        total += x - 9 if x > 9 else x
    return total % 10 == 0


def plain_base(text):
    """The four kinds, written straight from their definition."""
    n = lambda m: len(re.sub("[^0-9]", "", m))
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= n(m) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= n(m) <= 15),
    ]
    return [(k, *m.span()) for k, (p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m[0])]


def test_plain_identifiers_equal_the_definition():
    rng = random.Random(4)
    pieces = ["a.b", "@", "x-y.org", ".", " ", "-", "+", "1", "22", "192.168.0.1", "256", "4111 1111 1111 1111", "+44 (20) 7946-0018",
              "joe_s@mail.example.com", "%", "_", "é", "000", "5500-0000-0000-0004", "z" * 70]
    for _ in range(3000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(1, 14)))
        found = [x[:3] for x in find_identifiers(text) if not x[3]]
        assert found == sorted(plain_base(text)), text


def test_disguised_identifiers_lead_back_to_the_source():
    cases = {
        "write to jane.roe (at) example (dot) org today": ("email", "jane.roe (at) example (dot) org"),
        "ask jane at example dot org, please": ("email", "jane at example dot org"),
        "é jаne@exаmple.org é": ("email", "jаne@exаmple.org"),
        "call plus four four two zero seven nine four six zero zero one eight now": (
            "phone", "plus four four two zero seven nine four six zero zero one eight"),
        "card ４１１１ 1111 1111 1111 ok": ("card", "４１１１ 1111 1111 1111"),
    }
    for text, (kind, shown) in cases.items():
        found = [(KINDS[k], text[a:b]) for k, a, b, hidden in find_identifiers(text) if hidden]
        assert found == [(kind, shown)], text
    for clean in ("we met at noon. dot the i", "look at the dot on it", "one two three", "the cat (at home) sat", "Привет, как дела", ""):
        assert find_identifiers(clean) == []


def test_half_disguised_identifiers_give_both_spans():
    cases = {
        "jаne@example.org": ["jаne@example.org", "ne@example.org"],
        "joe@mail.example dot com": ["joe@mail.example", "joe@mail.example dot com"],
        "ja\u200bne@exam\u00adple.org": ["ja\u200bne@exam\u00adple.org"],
        "𝐣𝐚𝐧𝐞@example.org": ["𝐣𝐚𝐧𝐞@example.org"],
        "١٩٢.١٦٨.٠.١": ["١٩٢.١٦٨.٠.١"],
        "4111\u00a01111\u20131111\u00a01111": ["4111\u00a01111\u20131111\u00a01111"],
        "n" * 90 + ".a.b.c.d.e.f at example dot org": ["n" * 90 + ".a.b.c.d.e.f at example dot org"],
    }
    for shown, spans in cases.items():
        text = f"é see {shown} é"
        assert [text[a:b] for _, a, b, _ in find_identifiers(text)] == spans, shown


def test_texts_full_of_identifiers_take_seconds():
    shown = ["joe@example.org", "jаne@example.org", "kim at example dot com", "192.168.0.1", "a dot b", "x-y"]
    text = "; ".join(shown * 50_000)
    started = time.monotonic()
    assert len(find_identifiers(text)) == 5 * 50_000
    assert time.monotonic() - started < 60


def test_partly_spelled_numbers():
    cases = {
        "+1 415 555 one two three four": "phone", "plus 44 20 seven nine 46 0018": "phone", "4111 1111 1111 one one one one": "card",
        "four one one one 1111 1111 1111": "card", "one nine two dot one six eight dot zero dot one": "ip", "192.168.one.one": "ip",
    }
    for shown, kind in cases.items():
        text = f"see {shown}, or ask"
        assert [(KINDS[k], text[a:b], hidden) for k, a, b, hidden in find_identifiers(text)] == [(kind, shown, True)], text
    text = "card ４１１１ 1111 1111 1111 one of two"
    assert [text[a:b] for _, a, b, _ in find_identifiers(text)] == ["４１１１ 1111 1111 1111"]
    for clean in ("one of 12 or two", "4111 1111 1111 one one one two", "300 dot one dot two dot three", "3 plus 4 is seven"):
        assert find_identifiers(clean) == []


def test_documents_nulls_and_no_rows(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = document_personal_data(spark, sf001).collect()
    assert len(rows) == len(texts) and sum(r.n_email + r.n_phone for r in rows) > 0
    for r in rows:
        base = plain_base(texts[r.doc_id])
        listed = ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(x[0] == k for x in base) for k in range(4)]
    odd = spark.createDataFrame([(None, None, 1), (2, "z" * 300000 + "9" * 300000, 1), (2, "a@b.cd", 2)], "doc_id long, text string, found int")
    assert sorted(len(r.found) for r in find_personal_data(odd).collect()) == [0, 0, 1]
    assert find_personal_data(odd.limit(0)).count() == 0
