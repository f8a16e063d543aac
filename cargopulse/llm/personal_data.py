"""Find personal data, and the words beside it that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their
form. Each distinct value is a protected entity. A word that shares its
documents with an entity again and again, and hardly stands anywhere else,
tells a reader which entity was there even after that is gone. How much it
tells is the pointwise mutual information of word and entity, as a share of
the entity's own information content; words over a threshold are generalised,
and over a second one removed, wherever they stand in the corpus.

Everything runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargopulse.llm.common import found_spans, named, replaced, texts, written

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
#: Numbers of at least 16 digits; shorter ones are no cards.
CARD = r"[0-9](?:[\x20-]?[0-9]){15,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
#: Words that can give an entity away.
WORD = r"\p{L}[\p{L}\p{N}'’-]++"

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "term")
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def base_spans(text: Column) -> Column:
    """Values of the four forms in a text, by kind and then by place."""

    def of(kind: str, pattern: str) -> Column:
        valid = F.filter(found_spans(text, pattern), lambda s: _valid(kind, s["value"]))
        named = F.transform(valid, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"]))
        return F.when(text.rlike(pattern), named.cast(SPANS)).otherwise(F.array().cast(SPANS))

    return F.concat(of("email", EMAIL), of("ip", IP), of("card", CARD), of("phone", PHONE))


def _without(text: Column, spans: Column) -> Column:
    """``text`` with blanks in the place of ``spans``, so that all positions stay."""
    places = F.transform(spans, lambda s: named(start=s["start"], end=s["end"]))
    return replaced(text, places, lambda s, low, high: F.repeat(F.lit(" "), high - low))


def _words(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def _entities(spanned: DataFrame, width: int) -> DataFrame:
    """``row``, ``entity`` and ``is_first``: whether the row is the first with one of its contexts.

    The context of a value are the words within ``width`` characters of it.
    First is the text with the smallest digest, in whatever order rows are stored.
    """
    found = spanned.where(F.size("spans") > 0)
    values = found.select("row", F.xxhash64("text").alias("digest"), _without(F.col("text"), F.col("spans")).alias("plain"), F.explode("spans").alias("s"))
    low = F.greatest(F.col("s.start") - width, F.lit(0))
    window = F.substring("plain", low + 1, F.col("s.end") - low + width)
    # Words that the window may have cut do not count.
    cut = F.regexp_replace(window, r"\A[\p{L}\p{N}'’-]+", "")
    begun = F.when(low > 0, cut).otherwise(window)
    whole = F.when(low + F.length(window) < F.length("plain"), F.regexp_replace(begun, r"[\p{L}\p{N}'’-]++\z", "")).otherwise(begun)
    contexts = values.select("row", "digest", F.concat_ws(":", "s.kind", "s.value").alias("entity"), F.xxhash64(_words(whole)).alias("context"))
    contexts = written(contexts, "entity-contexts")
    firsts = contexts.groupBy("entity", "context").agg(F.min_by("row", F.struct("digest", "row")).alias("row")).select("row", "entity", F.lit(1).alias("is_first"))
    return contexts.select("row", "entity", F.lit(0).alias("is_first")).unionByName(firsts).groupBy("row", "entity").agg(F.max("is_first").alias("is_first"))


def revealing_words(spanned: DataFrame, width: int, generalise_at: float, min_docs: int) -> DataFrame:
    """``word`` and the highest ``disclosure`` of an entity by it, if at least ``generalise_at``.

    Word and entity need ``min_docs`` documents in common, however far apart
    they stand there. Copies of one passage would make all of its words look
    tied to the entity, so of the documents where an entity stands among the
    same words only one counts.
    """
    n_docs = spanned.count()
    placed = written(_entities(spanned, width), "entity-rows")
    entities = placed.groupBy("entity").agg(F.sum("is_first").alias("n_entity"), F.count("*").alias("n_rows")).where(F.col("n_entity") >= min_docs)
    total = n_docs - F.col("n_rows") + F.col("n_entity")
    # No word in more documents than this can reach the threshold.
    most = total * F.pow(F.col("n_entity") / total, F.lit(generalise_at)) + F.col("n_rows") - F.col("n_entity") + 1
    entities = written(entities.select("*", total.alias("total"), most.alias("most")), "entities")
    most = entities.agg(F.max("most")).first()[0] or 0

    plain = _without(F.col("text"), F.col("spans"))
    spoken = spanned.select("row", F.size("spans").alias("n_spans"), F.explode(F.array_distinct(_words(plain))).alias("word"))
    counts = spoken.groupBy("word").agg(F.count("*").alias("n_word")).where(F.col("n_word").between(min_docs, most))
    counts = written(counts, "word-counts")
    beside = spoken.where("n_spans > 0").join(counts, "word").select("row", "word", "n_word")
    pairs = beside.join(placed.join(entities, "entity"), "row").where("n_word <= most")
    same = [F.first(c).alias(c) for c in ("n_word", "n_entity", "total")]
    pairs = pairs.groupBy("entity", "word").agg(F.sum("is_first").alias("n_both"), F.count("*").alias("n_copies"), *same)
    pairs = pairs.where(F.col("n_both") >= min_docs)
    n_word = F.col("n_word") - F.col("n_copies") + F.col("n_both")
    tied = F.log(F.col("n_both") * F.col("total") / (F.col("n_entity") * n_word))
    disclosure = tied / F.log(F.greatest(F.col("total") / F.col("n_entity"), F.lit(1.000001)))
    return pairs.groupBy("word").agg(F.max(disclosure).alias("disclosure")).where(F.col("disclosure") >= generalise_at)


def _judged(docs: DataFrame, width: int = 60, generalise_at: float = 0.7, remove_at: float = 0.9, min_docs: int = 4) -> DataFrame:
    """``doc`` (a struct of all columns), ``text``, ``base`` and ``terms`` for every row."""
    text = F.coalesce("doc.text", F.lit(""))
    spanned = docs.select(F.struct(*docs.columns).alias("doc")).select("doc", text.alias("text"))
    # Written once, so that every row keeps its number.
    spanned = written(spanned.select("doc", base_spans(F.col("text")).alias("spans"), F.monotonically_increasing_id().alias("row")), "personal-data")
    spanned = spanned.select("row", "doc", text.alias("text"), "spans")
    told = written(revealing_words(spanned, width, generalise_at, min_docs), "revealing-words")

    plain = _without(F.col("text"), F.col("spans"))
    action = F.when(F.col("disclosure") >= remove_at, "remove").otherwise("generalise")
    spoken = spanned.select("row", F.explode(F.array_distinct(_words(plain))).alias("word")).join(told, "word")
    marks = written(spoken.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", action))).alias("actions")), "marks")
    joined = spanned.join(marks, "row", "left")
    places = found_spans(plain, WORD, lambda word: F.map_contains_key("actions", F.lower(word)))

    def term(s: Column) -> Column:
        return F.struct(s["start"], s["end"], F.lit("term").alias("kind"), s["value"], F.col("actions")[F.lower(s["value"])].alias("action"))

    none = F.array().cast("array<struct<start:int,end:int,kind:string,value:string,action:string>>")
    terms = F.when(F.col("actions").isNotNull(), F.transform(places, term)).otherwise(none)
    return joined.select("doc", "text", F.col("spans").alias("base"), terms.alias("terms"))


def find_personal_data(docs: DataFrame, **options: float) -> DataFrame:
    """``doc_id``, ``base`` and ``terms`` for every row: two arrays of spans.

    Spans have ``kind``, ``start``, ``end`` (code points, end exclusive) and
    ``value``; those of ``terms`` also ``action``, ``generalise`` or
    ``remove``. Words that reveal a value are marked in all documents, also
    in those without the value. A null text counts as empty and has no spans.
    Null and repeated ids are fine: every row is judged by itself.

    Options are ``generalise_at`` (0.7) and ``remove_at`` (0.9), the shares of
    disclosure from which words are marked, ``min_docs`` (4), the documents
    that word and value must share, and ``width`` (60), the characters on each
    side of a value by which copies of a passage are known.
    """
    return _judged(texts(docs), **options).select("doc.doc_id", "base", "terms")


def redact(text: Column, spans: Column) -> Column:
    """Replace spans (``start``, ``end``, ``label``) by their labels.

    Where spans overlap, the first one's label stands for all.
    """
    return replaced(text, spans, lambda s, low, high: F.when(s["start"] < low, "").otherwise(s["label"]))


def sanitise(docs: DataFrame, **options: float) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns stay.

    Values become ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``.
    Generalised words become ``<NAME>`` if capitalised, else ``<WORD>``;
    removed words leave nothing. Null texts stay null.
    """
    found = _judged(docs, **options)
    base = F.transform("base", lambda s: F.struct(s["start"], s["end"], F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">")).alias("label")))

    def labelled(term: Column) -> Column:
        kind = F.when(term["value"].rlike(r"^\p{Lu}"), "<NAME>").otherwise("<WORD>")
        return F.struct(term["start"], term["end"], F.when(term["action"] == "remove", "").otherwise(kind).alias("label"))

    cleaned = F.when(F.col("doc.text").isNotNull(), redact(F.col("text"), F.concat(base, F.transform("terms", labelled))))
    return found.select(*(cleaned.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns))
