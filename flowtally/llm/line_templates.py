"""Line dedup: drops lines whose template recurs across documents.

Lines are parsed as log messages are, with a tree of fixed depth (He et al., "Drain", ICWS 2017):
tokens that look like values are masked, and token count and leading tokens lead to a leaf. Inside a
leaf, the fields in which otherwise similar lines differ become ``<*>``. Drain does that line by
line; here it follows from counts per leaf, position and token. So no leaf is ever gathered in one
task, and the templates do not depend on the order of the input. Everything runs in SQL functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.lambdas import let
from flowtally.llm.columns import document_key, words
from flowtally.operators.sieve import prefiltered_left_join
from flowtally.operators.skew import lookup
from flowtally.plans.scratch import materialize

WILDCARD = "<*>"

# A token with a digit, or a mail or web address.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)\S*?(?:[0-9@]|://)\S*"
_FILTER_BUCKETS = 1 << 22


@dataclass(frozen=True)
class TreeSettings:
    """A template recurs if ``min_documents`` have it.

    ``depth`` leading tokens lead to a leaf. Of the tokens after them, lines must share a part of
    ``similarity`` to have one template.
    """

    min_documents: int = 10
    depth: int = 2
    similarity: float = 0.6

    def __post_init__(self) -> None:
        if self.min_documents < 2 or self.depth < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "expected 2 documents, 1 leading token and a similarity up to 1"
            )


def _digest(text: str) -> Column:
    return F.unhex(F.md5(text))


def _mask_variable_tokens(tokens: Column) -> Column:
    return F.regexp_replace(
        F.array_join(tokens, " "), _VARIABLE_TOKEN_PATTERN, WILDCARD
    )


def _lines(docs: DataFrame, depth: int) -> DataFrame:
    """Every line that has a token, with the ``leaf`` that the tree leads it to."""

    def leaf(tokens: Column) -> Column:
        return F.xxhash64(
            F.size(tokens), _mask_variable_tokens(F.slice(tokens, 1, depth))
        )

    lines = docs.select(document_key().alias("key"), "text").select(
        "key", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.col("line").rlike(r"\S")).withColumn(
        "leaf", let(words("line"), leaf)
    )


def _mask_candidate_lines(lines: DataFrame, busy: DataFrame) -> DataFrame:
    """The masked ``shape`` of the lines in the ``busy`` leaves, and of a few others."""
    # A filter of bounded size keeps the mass of one-off lines out of every shuffle.
    bucket = F.coalesce(F.pmod("leaf", F.lit(_FILTER_BUCKETS)), F.lit(0))
    buckets = F.broadcast(busy.select(bucket.alias("bucket")).distinct())
    likely = lines.withColumn("bucket", bucket).join(buckets, "bucket", "semi")

    # A line of nothing but values, such as a row of figures, only ever matches its exact copies.
    tokens = words("line")
    shape = let(
        _mask_variable_tokens(tokens),
        lambda masked: F.when(masked.rlike(r"\p{L}"), masked).otherwise(
            F.array_join(tokens, " ")
        ),
    )
    shaped = likely.select("key", "line_no", "leaf", shape.alias("shape"))
    return materialize(shaped.withColumn("shape_id", _digest("shape")))


def _infer_templates(shapes: DataFrame, depth: int, similarity: float) -> DataFrame:
    """The ``template`` of each distinct ``shape``.

    A token's support is the number of shapes of the leaf that have it in the same position. A line
    belongs with as many shapes as support ``similarity`` of its tokens after the leading ones. A
    token that at most half of those have is a variable field.
    """
    shapes = materialize(shapes.withColumn("number", F.monotonically_increasing_id()))
    tokens = F.split("shape", " ")
    fields = materialize(
        shapes.select("number", "leaf", F.posexplode(tokens).alias("position", "token"))
        .filter(F.col("position") >= depth)
        .select(
            "number", "position", F.xxhash64("leaf", "position", "token").alias("field")
        )
    )
    shared = materialize(fields.groupBy("field").count().filter("count > 1"))
    entry = F.struct("position", F.coalesce("count", F.lit(1)).alias("support"))
    supports = F.sort_array(F.collect_list(entry))["support"].alias("supports")
    profiles = lookup(fields, shared, ["field"], "left").groupBy("number").agg(supports)

    def generalised(peers: Column) -> Column:
        def field(token: Column, position: Column) -> Column:
            varies = 2 * F.get("supports", position - depth) <= peers
            return F.when(varies, WILDCARD).otherwise(token)

        return F.array_join(F.transform(tokens, field), " ")

    agreeing = F.ceil(similarity * F.size("supports")).cast("int")
    peers = F.get(F.sort_array("supports", asc=False), agreeing - 1)
    template = let(F.when(F.col("shape").rlike(r"\p{L}"), peers), generalised)
    templates = shapes.join(profiles, "number", "left").select(
        "shape_id", template.alias("template")
    )
    return materialize(templates.withColumn("template_id", _digest("template")))


def _mine_line_templates(
    docs: DataFrame, tree: TreeSettings
) -> tuple[DataFrame, DataFrame]:
    """The recurring lines, and the templates. Lines travel as digests, without their text."""
    all_lines = _lines(docs, tree.depth)
    sizes = all_lines.groupBy("leaf").count()
    busy = materialize(sizes.filter(F.col("count") >= tree.min_documents).drop("count"))
    lines = _mask_candidate_lines(all_lines, busy)
    shapes = lookup(
        lines.select("leaf", "shape_id", "shape"), busy, ["leaf"], "semi"
    ).distinct()
    templates = _infer_templates(shapes, tree.depth, tree.similarity)
    parsed = lookup(lines, templates.drop("template"), ["shape_id"])
    parsed = materialize(parsed.select("key", "line_no", "shape_id", "template_id"))
    spread = parsed.select("template_id", "key").distinct().groupBy("template_id")
    counted = spread.agg(F.count("*").alias("n_documents"), F.min("key").alias("first"))
    recurring = materialize(counted.filter(F.col("n_documents") >= tree.min_documents))
    found = lookup(parsed, recurring, ["template_id"])
    return found.withColumn("is_first", F.col("key") == F.col("first")), templates


def find_recurring_lines(
    docs: DataFrame, tree: TreeSettings = TreeSettings()
) -> DataFrame:
    """Every line whose template recurs.

    A row has the document's ``key``, the ``line_no`` from 0, the ``template``, its ``n_documents``
    and ``is_first``, which marks the document with the smallest id among them.
    """
    lines, templates = _mine_line_templates(docs, tree)
    found = lookup(lines, templates.drop("template_id"), ["shape_id"])
    return found.select("key", "line_no", "template", "n_documents", "is_first")


def drop_recurring_lines(
    docs: DataFrame, tree: TreeSettings = TreeSettings(), keep_first: bool = False
) -> DataFrame:
    """One row per input row: the struct ``row`` of its columns, ``n_lines`` and ``n_dropped``.

    ``row.text`` lacks the :func:`recurring_lines`; all else in it is unchanged, blank lines
    included. With ``keep_first`` the first document of a template keeps it, so that a text with
    many copies does not vanish from the corpus.

    A null text stays null and has no lines, and an empty one has one. Rows with the same id and
    text count as one document and get the same result; a null id comes first. Repeats within one
    document do not count, and an empty table gives an empty result.
    """
    lines, _ = _mine_line_templates(docs, tree)
    lines = lines.filter(~F.col("is_first")) if keep_first else lines
    drops = materialize(
        lines.groupBy("key").agg(F.collect_set("line_no").alias("dropped"))
    )

    def remaining(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped")
        return F.array_join(F.transform(kept, lambda number: all_lines[number]), "\n")

    all_lines = F.split("row.text", "\n")
    untouched = F.col("dropped").isNull()
    text = F.when(untouched, F.col("row.text")).otherwise(let(all_lines, remaining))
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return prefiltered_left_join(keyed, drops, "key").select(
        F.col("row").withField("text", text).alias("row"),
        F.coalesce(F.array_size(all_lines), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
