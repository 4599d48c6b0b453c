"""Find personal data in texts: by its form, and by the words that introduce it.

E-mail addresses, IP addresses, card numbers and phone numbers of a strict form
are found by patterns.  They are the seeds.  The words before them ("call me at",
"card number:") become lexical patterns, and these may introduce identifiers
that have no strict form: a phone number without its country code, a card number
with a wrong digit.  Patterns and identifiers make up a graph.  In each round a
pattern is trusted as far as what it introduces is known, and an identifier as
far as the patterns before it are trusted.

Everything is done by DataFrame functions.  Texts are scanned once, for places
with digits or an @.  All later steps see only these places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.llm.tables import stored
from claimlens.operators.joins import broadcast_if_small

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
LEAST_KNOWN = 8        # different known identifiers that a trusted pattern introduces, at least
LEAST_TRUST = 0.8      # share of all that it introduces
BROADCAST_ROWS = 500_000
CONTEXT_CHARS = 60     # before an identifier, to take its two words from

_SPACE = r"\x09-\x0D\x20"
# Possessive quantifiers keep the time in proportion to the text, whatever it holds.
_TOKEN = rf"[^{_SPACE}0-9@]*+[0-9@][^{_SPACE}]*+"
PLACE = rf"(?<![^{_SPACE}]){_TOKEN}(?:[ ().-]++{_TOKEN})*+"
_LOCAL = "A-Za-z0-9._%+-"
# Leftmost matches that do not overlap.  A match starts where no other could start before it.
FORMS = (
    rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[ -]?[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a form is an identifier of its kind."""
    digits = _digits(value)
    small = F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == 1, small).when(kind == 2, F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
            .when(kind == 3, F.length(digits).between(8, 15)).otherwise(True))


def _may_be(value: Column) -> Column:
    """The kinds that a value without a strict form may belong to."""
    size = F.length(_digits(value))
    rules = (value.rlike(r"^[^@]++@[^@]++$"),
             value.rlike(r"^[0-9]+(?:\.[0-9]+){3,7}$|^[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}$"),
             value.rlike(r"^[0-9][0-9 .-]*$") & size.between(12, 19),
             value.rlike(r"^[0-9(][0-9 ()./-]*$") & size.between(6, 15))
    return F.array_compact(F.array(*[F.when(rule, F.lit(kind)) for kind, rule in enumerate(rules)]))


def _places(docs: DataFrame) -> DataFrame:
    """Places with digits or an @, where they start, and the words before; and for each document a row without a place."""
    text = F.coalesce(F.col("text"), F.lit(""))
    parts = F.arrays_zip(F.split(text, PLACE, -1).alias("gap"), F.regexp_extract_all(text, F.lit(PLACE), F.lit(0)).alias("place"))   # one gap more than places
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")   # before rows are split
    rows = numbered.select("row", "doc_id", F.posexplode(parts).alias("at", "part"))
    words = F.filter(F.split(F.lower(F.right("part.gap", F.lit(CONTEXT_CHARS))), f"[{_SPACE}]+"), lambda w: w != "")
    last, size = F.when(F.col("part.place").isNotNull(), words), F.length("part.gap") + F.coalesce(F.length("part.place"), F.lit(0))
    rows = rows.select("row", "doc_id", "at", F.col("part.place").alias("place"), F.slice(F.reverse(last), 1, 2).alias("words"), F.length("part.gap").alias("gap"), size.alias("size"))
    before = F.sum("size").over(Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    return rows.select("row", "doc_id", "at", "place", "words", (F.coalesce(before, F.lit(0)) + F.col("gap")).alias("start"))


def _of_strict_form(places: DataFrame) -> DataFrame:
    """row, at, kind, start, end, value, words (if the place begins with it) of all valid matches."""
    forms = F.array(*[F.struct(F.lit(kind).alias("kind"), F.arrays_zip(F.split("place", form, -1).alias("gap"), F.regexp_extract_all("place", F.lit(form), F.lit(0)).alias("value")).alias("parts"))
                      for kind, form in enumerate(FORMS)])
    found = places.where("place is not null").select("row", "at", "start", "words", F.explode(F.filter(forms, lambda form: F.size(form["parts"]) > 1)).alias("form"))
    parts = found.select("row", "at", "start", "words", "form.kind", F.posexplode("form.parts").alias("n", "part")).select("*", "part.gap", "part.value").where("value is not null")
    before = F.sum(F.length("gap") + F.length("value")).over(Window.partitionBy("row", "at", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)) - F.length("value")
    spans = parts.withColumn("inside", before).where(_valid(F.col("kind"), F.col("value")))
    return spans.select("row", "at", "kind", (F.col("start") + F.col("inside")).alias("start"), (F.col("start") + F.col("inside") + F.length("value")).alias("end"), "value",
                        F.when(F.col("inside") <= 1, F.col("words")).alias("words"))


def _of_loose_form(places: DataFrame, strict: DataFrame) -> DataFrame:
    """Places without a valid match that may still be an identifier: row, at, kind, start, end, value, words."""
    begin = F.regexp_replace("place", r"^[^0-9A-Za-z@(:]++", "")
    value = F.regexp_replace(begin, r"(?<![^0-9A-Za-z)])[^0-9A-Za-z)]++$", "")
    open_places = places.where("place is not null").join(strict.select("row", "at").distinct(), ["row", "at"], "left_anti")
    start = F.col("start") + F.length("place") - F.length(begin)
    return (open_places.select("row", "at", F.explode(_may_be(value)).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), "words"))


def _edges(found: DataFrame, known: float) -> DataFrame:
    """Each identifier with the word and the two words before it."""
    patterns = F.array_distinct(F.transform(F.sequence(F.lit(1), F.size("words")), lambda n: F.array_join(F.reverse(F.slice("words", F.lit(1), n)), " ")))
    return found.where(F.size("words") > 0).select("kind", "value", F.explode(patterns).alias("pattern"), F.lit(known).alias("known"))


def trusted_identifiers(graph: DataFrame, rounds: int = ROUNDS, least_known: int = LEAST_KNOWN, least_trust: float = LEAST_TRUST) -> DataFrame:
    """kind, value and trust of identifiers that are not known but stand after trusted patterns.

    ``graph`` has one row for each kind, pattern and value, with ``known`` 1.0 or
    0.0.  A pattern's trust is the sum of its values' trust, divided by their
    number plus two.  The doubts of several patterns about a value multiply.
    """
    found = graph.select("kind", "value", F.col("known").alias("trust")).limit(0)
    for _ in range(rounds):
        weighed = graph.join(broadcast_if_small(found, BROADCAST_ROWS), ["kind", "value"], "left").withColumn("trust", F.greatest("known", F.coalesce("trust", F.lit(0.0))))
        patterns = weighed.groupBy("kind", "pattern").agg(F.sum("trust").alias("sum"), F.count(F.lit(1)).alias("n")).select("kind", "pattern", "sum", (F.col("sum") / (F.col("n") + 2)).alias("share"))
        patterns = stored(patterns.where((F.col("sum") >= least_known) & (F.col("share") >= least_trust)), "trusted-patterns")
        if not patterns.take(1):
            break
        open_values = graph.where("known = 0").join(broadcast_if_small(patterns, BROADCAST_ROWS), ["kind", "pattern"])
        found = stored(open_values.groupBy("kind", "value").agg((1 - F.exp(F.sum(F.log(1 - F.col("share"))))).alias("trust")), "trusted-identifiers")
    return found


def find_personal_data(docs: DataFrame, **rule) -> DataFrame:
    """Personal data in each document, with code point positions in its text.

    A span is ``strict`` if its form alone shows what it is, else the words before
    it do.  Null and empty texts have no spans.  Repeated rows each get a row, and
    equal identifiers count once when patterns are weighed, so copies lend them no
    trust.  Other columns are ignored.  ``rule`` goes to ``trusted_identifiers``.

    Result: doc_id, spans (array of kind, start, end, strict; by kind as listed in
    ``KINDS``, then start).
    """
    places = stored(_places(docs.select("doc_id", "text")), "identifier-places")
    strict = stored(_of_strict_form(places), "strict-identifiers")
    loose = stored(_of_loose_form(places, strict), "loose-identifiers")
    graph = stored(_edges(strict, 1.0).union(_edges(loose, 0.0)).groupBy("kind", "pattern", "value").agg(F.max("known").alias("known")), "identifier-graph")
    trusted = broadcast_if_small(trusted_identifiers(graph, **rule), BROADCAST_ROWS)
    best = F.max_by(F.struct("kind", "start", "end"), F.struct("trust", -F.col("kind")))   # one kind for each place
    added = loose.join(trusted, ["kind", "value"]).groupBy("row", "at").agg(best.alias("span")).select("row", "span.*", F.lit(False).alias("strict"))

    spans = strict.select("row", "kind", "start", "end", F.lit(True).alias("strict")).union(added)
    kind = docs.schema["doc_id"].dataType.simpleString()
    marked = places.where("place is null").select("row", "doc_id", F.lit(None).cast("struct<kind:int,start:bigint,end:bigint,strict:boolean>").alias("span"))
    named = spans.select("row", F.lit(None).cast(kind).alias("doc_id"), F.struct("kind", F.col("start").cast("long"), F.col("end").cast("long"), "strict").alias("span"))
    names = F.array(*map(F.lit, KINDS))
    return (marked.union(named).groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.array_sort(F.collect_list("span")).alias("spans"))
            .select("doc_id", F.transform("spans", lambda s: F.struct(F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["strict"].alias("strict"))).alias("spans")))
