"""Find credentials in texts: known formats, and strings too random to be words.

Known formats are matched by pattern.  Other candidates are long runs of token
characters that hold a digit; a window slides along each, its Shannon
entropy kept up to date from the count of the character that enters and the
one that leaves, and windows above the limit of the string's character class
are reported as one span.  Identifiers that are random but public (UUIDs,
checksums after a digest name, date stamps) are on an allow-list.

All positions are code points from the start of the text, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from notilake.llm.tables import load

# Kinds in the order in which spans with one start are listed: pattern, shortest secret, group that holds it.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 8
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
RANDOM = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "random"]

# Candidates that look random and are no secrets.
ALLOWED = (
    "^([0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"  # UUID
    "|(sha1|sha256|sha384|sha512|md5)[-=_].*"  # named checksum
    "|[0-9_/=+-]+"  # dates, phone and serial numbers
    ")$"
)
# A path is allowed only if it falls into words and numbers; base64 can hold slashes as well.
PATH = "^[A-Za-z]*/[A-Za-z0-9/_-]*/[A-Za-z0-9/_-]*$"
PATH_BREAKS = "[/_-]+|(?<=[a-z])(?=[A-Z][a-z])"
PATH_PART = "^[0-9]*([A-Z]?[a-z]*|[A-Z]*)[0-9]*$"

WINDOW = 20
# Character classes, most specific first: pattern of the whole string, and bits per character from which a window is random.
CLASSES = [("^[0-9a-fA-F]+$", 3.0), ("^[A-Za-z0-9]+$", 3.7), ("^.+$", 3.9)]


def matches(text: str, pattern: str, kind: str) -> Column:
    """Leftmost matches that don't overlap, as (start, stop, kind, found).

    The pieces between matches come from splitting at the same pattern, so
    the lengths of pieces and matches add up to each match's position.
    """
    quoted = "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return F.expr(f"""
      CASE WHEN {text} rlike {quoted} THEN aggregate(
        zip_with(split({text}, {quoted}, -1), regexp_extract_all({text}, {quoted}, 0),
                 (gap, found) -> named_struct('gap', gap, 'found', found)),
        named_struct('at', 0, 'spans', filter(array(
          named_struct('start', 0, 'stop', 0, 'kind', {KINDS.index(kind)}, 'found', '')), x -> false)),
        (s, m) -> CASE WHEN m.found IS NULL THEN s ELSE named_struct(
          'at', s.at + char_length(m.gap) + char_length(m.found),
          'spans', concat(s.spans, array(named_struct(
            'start', s.at + char_length(m.gap), 'stop', s.at + char_length(m.gap) + char_length(m.found),
            'kind', {KINDS.index(kind)}, 'found', m.found)))) END,
        s -> s.spans)
      ELSE filter(array(named_struct('start', 0, 'stop', 0, 'kind', 0, 'found', '')), x -> false) END""")


def random_spans(candidates: str, window: int = WINDOW) -> Column:
    """Of each candidate, the stretch covered by windows above its class's entropy limit.

    A string is split into characters and its class settled once, so the work grows with its
    length.  ``counts`` maps each character to its number in the window.  With n of it,
    a character adds n * log2(n) to ``total``, and the entropy of a window
    of w characters is log2(w) - total / w.  A step first judges the window that ends before it.
    """
    limit = "CASE " + " ".join(f"WHEN c.found rlike '{pattern}' THEN {bits}D" for pattern, bits in CLASSES) + " END"
    # The largest total at which a window still counts as random.
    prepared = f"""transform({candidates}, c -> struct(
        c.start AS start, c.kind AS kind, split(c.found, '') AS chars, char_length(c.found) AS size, c.found AS found,
        {window} * (log2({window}) - {limit}) AS most))"""
    term = "({0} * log2(greatest({0}, 1)))"
    entering, leaving = "c.chars[i - 1]", f"get(c.chars, i - 1 - {window})"
    n_in = f"coalesce(s.counts[{entering}], 0)"
    # The character that enters is counted first, so the one that leaves is there.
    n_out = f"(coalesce(s.counts[{leaving}], 0) + CASE WHEN {entering} = {leaving} THEN 1 ELSE 0 END)"
    gain = f"{term.format(f'({n_in} + 1)')} - {term.format(n_in)}"
    loss = f"CASE WHEN i > {window} THEN {term.format(n_out)} - {term.format(f'({n_out} - 1)')} ELSE 0D END"
    moved = f"""map_concat(
        map_filter(s.counts, (k, v) -> k <> {entering} AND (i <= {window} OR k <> {leaving})),
        CASE WHEN i > {window} AND {entering} <> {leaving}
          THEN map({entering}, {n_in} + 1, {leaving}, {n_out} - 1)
          WHEN i > {window} THEN map({entering}, {n_in}) ELSE map({entering}, {n_in} + 1) END)"""

    def random(end: str) -> str:
        return f"({end} >= {window} AND s.total <= c.most)"

    return F.expr(f"""
      filter(transform({prepared}, c -> aggregate(
        sequence(1, c.size),
        named_struct('counts', map_filter(map('', 0), (k, v) -> false), 'total', 0D, 'first', -1, 'last', -1),
        (s, i) -> named_struct(
          'counts', {moved},
          'total', s.total + {gain} - {loss},
          'first', CASE WHEN s.first < 0 AND {random('i - 1')} THEN i - 1 - {window} ELSE s.first END,
          'last', CASE WHEN {random('i - 1')} THEN i - 1 ELSE s.last END),
        s -> named_struct(
          'start', c.start + CASE WHEN s.first < 0 THEN c.size - {window} ELSE s.first END,
          'stop', c.start + CASE WHEN {random('c.size')} THEN c.size ELSE s.last END, 'kind', c.kind,
          'found', CASE WHEN s.first >= 0 OR {random('c.size')} THEN c.found END))), x -> x.found IS NOT NULL)""")


def allowed(found: Column) -> Column:
    """Whether a candidate only looks random."""
    words = F.forall(F.split(found, PATH_BREAKS), lambda part: part.rlike(PATH_PART))
    return found.rlike(ALLOWED) | (found.rlike(PATH) & words)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of each document row: (doc_id, base, random), arrays of (start, stop, kind, found).

    ``base`` holds matches of the known formats, ``random`` the high-entropy
    spans that lie in none of them.  A null or empty text has none.  Repeated
    rows each give a row.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    assigned = F.filter(
        matches("text", ASSIGN, "assign"),
        lambda m: F.length(F.regexp_extract(m["found"], ASSIGN, 2)) >= ASSIGN_LENGTH,
    )
    known = text.select(
        "doc_id",
        F.array_sort(F.concat(assigned, matches("text", ACCESS, "access"), matches("text", HEX, "hex"))).alias("base"),
        matches("text", RANDOM, "random").alias("runs"),
    )
    candidates = known.withColumn("runs", F.filter("runs", lambda c: c["found"].rlike("[0-9]") & ~allowed(c["found"])))
    scored = candidates.withColumn("random", random_spans("runs"))
    apart = F.expr("filter(random, r -> NOT exists(base, b -> b.start <= r.start AND b.stop >= r.stop))")
    return scored.select("doc_id", "base", apart.alias("random"))


def listed(spans: str) -> Column:
    """Spans as text: kind:start:end, comma-joined by start and then kind."""
    names = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return F.expr(f"""
      array_join(transform(array_sort(transform({spans}, x -> struct(x.start AS start, x.kind AS kind, x.stop AS stop))),
        x -> concat_ws(':', {names}[x.kind], x.start, x.stop)), ',')""")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    found = find_secrets(load(spark, root, "documents"))
    count = {k: F.expr(f"size(filter(base, x -> x.kind = {i}))").cast("long") for i, k in enumerate(KINDS[:3])}
    return found.select(
        "doc_id",
        *[n.alias(f"n_{k}") for k, n in count.items()],
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("concat(base, random)").alias("spans"),
    )
