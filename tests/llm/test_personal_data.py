"""Personal data against plain regular expressions; words that give entities away."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from cargopulse.llm import personal_data as p

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def _slow(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {
                "email": True,
                "ip": kind == "ip" and all(int(x) <= 255 for x in m[0].split(".")),
                "card": 16 <= len(digits) <= 19 and _luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if fits[kind]:
                found.append((kind, m.start(), m.end()))
    return found


def test_forms(spark):
    random.seed(2)
    # Invented values and random noise around them.
    values = ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+12", "10.0.0.255", "0010.256.1.1", "1.2.3.4.5.6.7.8", "a@b.c+d@e.f"]
    noise = ["x", " ", "é", "😀", ".", "@", "7", "+", "-", "\n", "a.b@c-d.example"]
    made_up = ["".join(random.choices(values + noise * 2, k=random.randint(0, 14))) for _ in range(600)]
    made_up += ["1" * 3000, "1 " * 3000, "a" * 30_000 + "@", "+1" + " 2" * 5000, "4111111111111111"]
    docs = spark.createDataFrame(list(enumerate(made_up)), "doc_id long, text string").repartition(8)
    rows = docs.select("doc_id", p.base_spans(docs["text"]).alias("s")).collect()
    for row in rows:
        assert [(s["kind"], s["start"], s["end"]) for s in row["s"]] == _slow(made_up[row["doc_id"]]), made_up[row["doc_id"]][:200]


def _letters(spark):
    """Made-up letters: one name always stands beside one address; others are strangers."""
    random.seed(7)
    words = [a + b for a in "ba ko li mu ne po ri su ta vo".split() for b in "dal fen gor hin jup kal".split()]

    def talk(n):
        return " ".join(random.choices(words, k=n))

    texts = [f"{talk(30)} Zebulon {talk(4)} zeb@mail.example {talk(30)}" for _ in range(8)]
    texts += [f"{talk(30)} u{i}@mail.example {talk(30)}" for i in range(20)] + [talk(60) for _ in range(300)]
    copied = f"{talk(9)} Copperfield {talk(9)} copy@mail.example {talk(9)}"
    texts += [f"{copied} {talk(3)}" for _ in range(9)]
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")


def test_words_that_reveal_an_entity(spark):
    letters = _letters(spark)
    found = {r["doc_id"]: r for r in p.find_personal_data(letters).collect()}
    assert len(found) == letters.count()
    for row in found.values():
        assert [t["value"] for t in row["terms"]] == (["Zebulon"] if row["doc_id"] < 8 else [])
    cleaned = {r["doc_id"]: r for r in p.sanitise(letters).collect()}
    for row in letters.collect():
        after = cleaned[row["doc_id"]]["text"]
        assert "@" not in after and "Zebulon" not in after
        assert after == re.sub(r"\S+@mail.example", "<EMAIL>", row["text"].replace("Zebulon", ""))


def test_an_address_that_always_stands_in_one_signature(spark):
    # Made-up letters that end in the same signature.
    random.seed(11)
    words = [a + b for a in "ba ko li mu ne po ri su ta vo".split() for b in "dal fen gor hin jup kal".split()]
    bodies = [" ".join(random.choices(words, k=40)) for _ in range(300)]
    texts = [f"{t} Yours Quentin Oxblood q@mail.example" if i < 6 else t for i, t in enumerate(bodies)]
    found = p.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in found:
        assert [t["value"] for t in row["terms"]] == (["Yours", "Quentin", "Oxblood"] if row["doc_id"] < 6 else [])


def test_revealing_words_are_marked_wherever_they_stand(spark):
    # Made-up letters: the name stands far from the address, or without it.
    random.seed(12)
    words = [a + b for a in "ba ko li mu ne po ri su ta vo".split() for b in "dal fen gor hin jup kal".split()]
    talk = [" ".join(random.choices(words, k=40)) for _ in range(600)]
    texts = [f"Zebulon {talk[i]} zeb@mail.example {talk[-i - 1]}" for i in range(8)] + [f"{talk[8]} zebulon, Zebulon"] + talk[9:300]
    rows = [(None if i == 8 else i, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: [(t["start"], t["value"]) for t in r["terms"]] for r in p.find_personal_data(docs).collect()}
    at = len(talk[8]) + 1
    assert found.pop(None) == [(at, "zebulon"), (at + 9, "Zebulon")]
    assert all(terms == ([(0, "Zebulon")] if i < 8 else []) for i, terms in found.items())
    assert p.sanitise(docs).where("lower(text) like '%zebulon%' or text like '%@%'").count() == 0


def test_row_order_does_not_matter(spark):
    # Made-up letters: the same two passages stand in many texts with one address.
    random.seed(13)
    words = [a + b for a in "ba ko li mu ne po ri su ta vo".split() for b in "dal fen gor hin jup kal".split()]
    texts = [" ".join(random.choices(words, k=40)) for _ in range(300)]
    near = [" ".join(random.choices(words, k=20)) for _ in range(4)]
    letters = [f"{'Zebulon' if i % 3 else ''} {texts[i]} {near[i % 4]} zeb@mail.example {near[i % 4]}" for i in range(24)] + texts[24:]
    rows = list(enumerate(letters))
    found = []
    for order in (rows, rows[::-1], random.sample(rows, len(rows))):
        marked = p.find_personal_data(spark.createDataFrame(order, "doc_id long, text string").repartition(len(found) + 1)).collect()
        found.append({r["doc_id"]: [(t["start"], t["value"]) for t in r["terms"]] for r in marked})
    assert found[0] == found[1] == found[2]


def test_texts_with_very_many_values(spark):
    # Made-up addresses, some of them inside longer ones, over many blocks of spans.
    random.seed(14)
    parts = ["ann@mail.example", "é 10.0.0.1", "1.2.3.4@x.y", "word", "+1 555 010 9999", "1.2.3.4." * 150 + "5@x.y"]
    texts = [" ".join(random.choices(parts, weights=[9, 9, 9, 9, 9, 0.1], k=n)) for n in (100, 129, 400, 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = p.base_spans(F.col("text"))
    label = F.transform("spans", lambda s: F.struct(s["start"], s["end"], F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("label")))
    rows = docs.withColumn("spans", spans).select("doc_id", "spans", p._without(F.col("text"), F.col("spans")).alias("plain"), p.redact(F.col("text"), label).alias("redacted"))
    for row in rows.collect():
        text = texts[row["doc_id"]]
        found = _slow(text)
        assert [(s["kind"], s["start"], s["end"]) for s in row["spans"]] == found
        plain, redacted, at = list(text), [], 0
        for start, end, kind in sorted((start, end, kind) for kind, start, end in found):
            plain[start:end] = " " * (end - start)
            if start >= at:
                redacted += [text[at:start], f"<{kind}>"]
            at = max(at, end)
        assert row["plain"] == "".join(plain)
        assert row["redacted"] == "".join(redacted) + text[at:]


def test_odd_documents(odd_docs, no_docs):
    found = p.find_personal_data(odd_docs).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r["doc_id"] for r in odd_docs.collect())
    assert not any(r["base"] or r["terms"] for r in found)
    assert sorted(map(str, p.sanitise(odd_docs).collect())) == sorted(map(str, odd_docs.collect()))
    assert p.find_personal_data(no_docs).count() == 0
