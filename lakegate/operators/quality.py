"""Declarative data-quality rules evaluated as Spark column expressions.

A rule is a plain Python object. Evaluation turns every rule into
  * an optional row flag (does this row pass?), and
  * a metric, an aggregate over the table, with a verdict on that metric.

All metrics of a ruleset are computed in one aggregation, so adding a simple rule adds no scan.
Only uniqueness and referential-integrity rules shuffle rows: uniqueness joins each row to the
keys that occur more than once (never a window over the key, which would put a hot key in one
task), and integrity joins to the de-duplicated keys of the other table (so it cannot multiply
rows). Adaptive execution broadcasts those key sets when they turn out small and splits skewed
key partitions when they do not.

Metric definitions (``rows`` counts all rows, repeats included; a ratio over no rows is 1.0):
  RowCount          rows                                   table-level
  ColumnCount       number of columns                      table-level
  ColumnExists      1.0 if present else 0.0                table-level
  CustomSql         the scalar the query returns           table-level, a null scalar fails
  Completeness      non-null rows / rows                   table-level
  IsComplete        non-null rows / rows                   row passes when not null
  IsUnique          rows whose non-null key occurs once / rows with a non-null key
                                                           row passes when null or unique
  IsPrimaryKey      rows whose non-null key occurs once / rows
                                                           every copy of a repeated key fails
  ColumnLength      rows whose length meets the condition / rows (null has length 0)
  IsNonNegative     rows that are null or read as a number >= 0 (not NaN) / rows
  IsContainedIn     rows that are null or in the list (exact, case-sensitive) / rows
  ReferentialIntegrity rows whose key is in the other table / rows (a null key fails)
Row rules pass when their metric is 1.0 unless they carry their own condition.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakegate.functions.text import text_length

PASSED = "Passed"
FAILED = "Failed"

OUTCOME_SCHEMA = "rule STRING, outcome STRING, metric DOUBLE, failure_reason STRING"


# ---------------------------------------------------------------------------------------------
# Conditions
# ---------------------------------------------------------------------------------------------


def _fmt(v: float) -> str:
    """Numbers as written: integers without a fraction, floats in shortest form."""
    return str(v) if isinstance(v, int) else repr(float(v))


@dataclass(frozen=True)
class Condition:
    """A numeric test: ``eq, gt, ge, lt, le`` or ``between`` (ends excluded unless inclusive)."""

    op: str
    value: float
    upper: float | None = None
    inclusive: bool = False

    def test(self, x: Column) -> Column:
        v = F.lit(self.value)
        if self.op == "eq":
            return x == v
        if self.op == "gt":
            return x > v
        if self.op == "ge":
            return x >= v
        if self.op == "lt":
            return x < v
        if self.op == "le":
            return x <= v
        if self.op == "between":
            hi = F.lit(self.upper)
            if self.inclusive:
                return (x >= v) & (x <= hi)
            return (x > v) & (x < hi)
        raise ValueError(f"unknown condition {self.op!r}")

    def text(self) -> str:
        symbols = {"eq": "=", "gt": ">", "ge": ">=", "lt": "<", "le": "<="}
        if self.op == "between":
            return f"between {_fmt(self.value)} and {_fmt(self.upper)}"
        return f"{symbols[self.op]} {_fmt(self.value)}"


def eq(v: float) -> Condition:
    """Condition: the metric equals ``v``."""
    return Condition("eq", v)


def gt(v: float) -> Condition:
    """Condition: the metric is greater than ``v``."""
    return Condition("gt", v)


def ge(v: float) -> Condition:
    """Condition: the metric is at least ``v``."""
    return Condition("ge", v)


def lt(v: float) -> Condition:
    """Condition: the metric is less than ``v``."""
    return Condition("lt", v)


def le(v: float) -> Condition:
    """Condition: the metric is at most ``v``."""
    return Condition("le", v)


def between(lo: float, hi: float, inclusive: bool = False) -> Condition:
    """Condition: the metric lies between ``lo`` and ``hi``, ends excluded unless ``inclusive``."""
    return Condition("between", lo, hi, inclusive)


def _q(name: str) -> str:
    return json.dumps(name, ensure_ascii=False)


def _col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, 1.0 when ``den`` is 0."""
    return F.when(den == 0, F.lit(1.0)).otherwise(num.cast("double") / den.cast("double"))


def _count_true(flag: Column) -> Column:
    return F.count_if(F.coalesce(flag, F.lit(False)))


# Null-key rows never match a key join; they are spread over this many salt values instead of
# all hashing to one reducer.
NULL_KEY_SALTS = 1024


def _hashable(df: DataFrame) -> list[Column]:
    """Columns ``xxhash64`` accepts (no maps or variants), for salting."""
    return [_col(f.name) for f in df.schema.fields if not any(t in f.dataType.simpleString() for t in ("map<", "variant"))]


def _join_key(groups: Sequence[Column], keys: Sequence[Column], present: Column, salt_from: Sequence[Column]) -> Column:
    """Join key ``(groups..., present, keys..., salt)``. Rows without a key carry
    ``present = false`` and a hash salt, so they match nothing and spread evenly."""
    salt = F.pmod(F.xxhash64(*salt_from), F.lit(NULL_KEY_SALTS)).cast("int") if salt_from else F.lit(0)
    fields = [g.alias(f"g{i}") for i, g in enumerate(groups)]
    keys_f = [k.alias(f"k{i}") for i, k in enumerate(keys)]
    return F.when(present, F.struct(*fields, F.lit(True).alias("p"), *keys_f, F.lit(0).alias("s"))).otherwise(
        F.struct(*fields, F.lit(False).alias("p"), *keys_f, salt.alias("s"))
    )


# ---------------------------------------------------------------------------------------------
# Rules
# ---------------------------------------------------------------------------------------------


@dataclass
class Rule:
    """Base rule. ``name`` labels the rule in row outcomes; ``text`` is its rule text."""

    name: str | None = field(default=None, kw_only=True)

    @property
    def text(self) -> str:
        """The rule as text; every concrete rule defines it."""
        raise NotImplementedError

    @property
    def label(self) -> str:
        return self.name or self.text

    def columns(self) -> list[str]:
        return []

    def sources(self) -> list[str]:
        return []

    # Evaluation hooks; ``tag`` is a unique prefix for helper columns of this rule.
    def prepare(self, df: DataFrame, ctx: EvalContext, tag: str) -> DataFrame:
        return df

    def row_pass(self, tag: str) -> Column | None:
        return None

    def metric(self, tag: str, ctx: EvalContext) -> Column:
        raise NotImplementedError

    def verdict(self, metric: Column) -> Column:
        return metric == F.lit(1.0)


@dataclass
class RowCount(Rule):
    cond: Condition = field(default_factory=lambda: gt(0))

    @property
    def text(self) -> str:
        return f"RowCount {self.cond.text()}"

    def metric(self, tag, ctx):
        return F.count(F.lit(1)).cast("double")

    def verdict(self, metric):
        return self.cond.test(metric)


@dataclass
class ColumnCount(Rule):
    cond: Condition = field(default_factory=lambda: gt(0))

    @property
    def text(self) -> str:
        return f"ColumnCount {self.cond.text()}"

    def metric(self, tag, ctx):
        return F.lit(float(len(ctx.columns)))

    def verdict(self, metric):
        return self.cond.test(metric)


@dataclass
class ColumnExists(Rule):
    column: str = ""

    @property
    def text(self) -> str:
        return f"ColumnExists {_q(self.column)}"

    def metric(self, tag, ctx):
        return F.lit(0.0 if _absent([self.column], ctx.columns) else 1.0)

    def reason(self, ctx) -> str | None:
        return None if not _absent([self.column], ctx.columns) else f"column {self.column!r} does not exist"


@dataclass
class CustomSql(Rule):
    """A scalar query over the table under check, which the SQL names ``primary``."""

    sql: str = ""
    cond: Condition = field(default_factory=lambda: eq(0))

    @property
    def text(self) -> str:
        return f"CustomSql {_q(self.sql)} {self.cond.text()}"

    def scalar(self, spark: SparkSession, df: DataFrame) -> float | None:
        # The table's name after FROM or JOIN, or before a column, in any case; never in a literal.
        names = re.compile(r"'(?:[^']|'')*'|(?P<lead>\b(?:from|join)\s+)primary\b|\bprimary(?=\s*\.)", re.IGNORECASE)
        query = names.sub(lambda m: m[0] if m[0].startswith("'") else f"{m['lead'] or ''}{{primary}}", self.sql)
        row = spark.sql(query, primary=df).first()
        if row is None or row[0] is None:
            return None
        return float(row[0])

    def metric(self, tag, ctx):
        return F.lit(ctx.scalars.get(tag)).cast("double")

    def verdict(self, metric):
        return F.coalesce(self.cond.test(metric), F.lit(False))


@dataclass
class Completeness(Rule):
    column: str = ""
    cond: Condition = field(default_factory=lambda: eq(1.0))

    @property
    def text(self) -> str:
        return f"Completeness {_q(self.column)} {self.cond.text()}"

    def columns(self):
        return [self.column]

    def metric(self, tag, ctx):
        return _ratio(F.count(_col(self.column)), F.count(F.lit(1)))

    def verdict(self, metric):
        return self.cond.test(metric)


@dataclass
class IsComplete(Rule):
    column: str = ""

    @property
    def text(self) -> str:
        return f"IsComplete {_q(self.column)}"

    def columns(self):
        return [self.column]

    def row_pass(self, tag):
        return _col(self.column).isNotNull()

    def metric(self, tag, ctx):
        return _ratio(F.count(_col(self.column)), F.count(F.lit(1)))


@dataclass
class IsUnique(Rule):
    keys: Sequence[str] = ()
    primary_key = False

    def __post_init__(self):
        if isinstance(self.keys, str):
            self.keys = [self.keys]

    @property
    def text(self) -> str:
        kind = "IsPrimaryKey" if self.primary_key else "IsUnique"
        return f"{kind} " + " ".join(_q(k) for k in self.keys)

    def columns(self):
        return list(self.keys)

    def _key_present(self) -> Column:
        cond = F.lit(True)
        for k in self.keys:
            cond = cond & _col(k).isNotNull()
        return cond

    def prepare(self, df, ctx, tag):
        # Keys occurring more than once (within each group when evaluating by group). The
        # partial aggregation runs map-side, so a hot key is pre-counted before the shuffle;
        # rows without a key are salted so they spread, and AQE splits other skewed keys.
        groups = [_col(c) for c in ctx.groups]
        keys = [_col(k) for k in self.keys]
        present = self._key_present()
        dups = (
            df.where(present)
            .groupBy(*groups, *keys)
            .agg(F.count(F.lit(1)).alias(f"{tag}_n"))
            .where(F.col(f"{tag}_n") > 1)
            .select(_join_key(groups, keys, F.lit(True), []).alias(f"{tag}_jk"), F.lit(True).alias(f"{tag}_dup"))
        )
        left = df.withColumn(f"{tag}_lk", _join_key(groups, keys, present, _hashable(df)))
        joined = left.join(dups, F.col(f"{tag}_lk") == F.col(f"{tag}_jk"), "left")
        return joined.drop(f"{tag}_lk", f"{tag}_jk")

    def _unique(self, tag) -> Column:
        return self._key_present() & F.col(f"{tag}_dup").isNull()

    def row_pass(self, tag):
        if self.primary_key:
            return self._unique(tag)
        return ~self._key_present() | F.col(f"{tag}_dup").isNull()

    def metric(self, tag, ctx):
        if self.primary_key:
            return _ratio(_count_true(self._unique(tag)), F.count(F.lit(1)))
        return _ratio(_count_true(self._unique(tag)), _count_true(self._key_present()))


@dataclass
class IsPrimaryKey(IsUnique):
    primary_key = True


@dataclass
class ColumnLength(Rule):
    column: str = ""
    cond: Condition = field(default_factory=lambda: gt(0))

    @property
    def text(self) -> str:
        return f"ColumnLength {_q(self.column)} {self.cond.text()}"

    def columns(self):
        return [self.column]

    def row_pass(self, tag):
        return self.cond.test(text_length(_col(self.column)))

    def metric(self, tag, ctx):
        return _ratio(_count_true(self.row_pass(tag)), F.count(F.lit(1)))


def reads_non_negative(x: Column, dtype: T.DataType) -> Column:
    """True when ``x`` reads as a decimal number, is not NaN and is at least 0.

    A cast alone would also read texts like ``5d`` or ``0x1p3``.
    """
    if isinstance(dtype, T.StringType):
        x = F.when(x.rlike(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"), x)
    num = x.try_cast("double") if isinstance(dtype, T.StringType) else x.cast("double")
    return num.isNotNull() & ~F.isnan(num) & (num >= 0)


@dataclass
class IsNonNegative(Rule):
    column: str = ""

    @property
    def text(self) -> str:
        return f"IsNonNegative {_q(self.column)}"

    def columns(self):
        return [self.column]

    def row_pass(self, tag):
        return F.col(f"{tag}_ok")

    def prepare(self, df, ctx, tag):
        c = _col(self.column)
        return df.withColumn(f"{tag}_ok", c.isNull() | reads_non_negative(c, df.schema[self.column].dataType))

    def metric(self, tag, ctx):
        return _ratio(_count_true(self.row_pass(tag)), F.count(F.lit(1)))


@dataclass
class IsContainedIn(Rule):
    column: str = ""
    values: Sequence[str] = ()

    @property
    def text(self) -> str:
        listed = ",".join(json.dumps(v, ensure_ascii=False) for v in self.values)
        return f"IsContainedIn {_q(self.column)} [{listed}]"

    def columns(self):
        return [self.column]

    def row_pass(self, tag):
        c = _col(self.column)
        return c.isNull() | c.isin(list(self.values))

    def metric(self, tag, ctx):
        return _ratio(_count_true(self.row_pass(tag)), F.count(F.lit(1)))


@dataclass
class ReferentialIntegrity(Rule):
    """Rows whose key occurs in another table, named ``source`` in the evaluation's sources."""

    keys: Sequence[str] = ()
    source: str = ""
    source_keys: Sequence[str] = ()
    cond: Condition = field(default_factory=lambda: eq(1.0))

    def __post_init__(self):
        if isinstance(self.keys, str):
            self.keys = [self.keys]
        if isinstance(self.source_keys, str):
            self.source_keys = [self.source_keys]

    @property
    def text(self) -> str:
        mine = ",".join(self.keys)
        theirs = ",".join(f"{self.source}.{k}" for k in self.source_keys)
        return f"ReferentialIntegrity {_q(mine)} {_q(theirs)} {self.cond.text()}"

    def columns(self):
        return list(self.keys)

    def sources(self):
        return [self.source]

    def prepare(self, df, ctx, tag):
        other = ctx.sources[self.source]
        present = F.lit(True)
        for k in self.source_keys:
            present = present & _col(k).isNotNull()
        distinct_keys = (
            other.where(present)
            .select(
                _join_key(
                    [], [_col(k).cast(df.schema[m].dataType) for k, m in zip(self.source_keys, self.keys)], F.lit(True), []
                ).alias(f"{tag}_jk")
            )
            .distinct()
            .withColumn(f"{tag}_hit", F.lit(True))
        )
        mine = F.lit(True)
        for k in self.keys:
            mine = mine & _col(k).isNotNull()
        left = df.withColumn(f"{tag}_lk", _join_key([], [_col(k) for k in self.keys], mine, _hashable(df)))
        return left.join(distinct_keys, F.col(f"{tag}_lk") == F.col(f"{tag}_jk"), "left").drop(f"{tag}_lk", f"{tag}_jk")

    def row_pass(self, tag):
        return F.col(f"{tag}_hit").isNotNull()

    def metric(self, tag, ctx):
        return _ratio(_count_true(self.row_pass(tag)), F.count(F.lit(1)))

    def verdict(self, metric):
        return self.cond.test(metric)


@dataclass
class Composite(Rule):
    """``AND``/``OR`` of rules. ``COLUMN`` combines table verdicts; ``ROW`` combines row flags."""

    op: str = "AND"
    rules: Sequence[Rule] = ()
    method: str = "COLUMN"

    @property
    def text(self) -> str:
        joined = f" {self.op} ".join(f"({r.text})" for r in self.rules)
        return f"{joined} [{self.method}]"

    def columns(self):
        return [c for r in self.rules for c in r.columns()]

    def sources(self):
        return [s for r in self.rules for s in r.sources()]

    def prepare(self, df, ctx, tag):
        for i, r in enumerate(self.rules):
            df = r.prepare(df, ctx, f"{tag}_{i}")
        return df

    def _combine(self, parts: list[Column]) -> Column:
        out = parts[0]
        for p in parts[1:]:
            out = (out & p) if self.op.upper() == "AND" else (out | p)
        return out

    def row_pass(self, tag):
        if self.method != "ROW":
            return None
        flags = []
        for i, r in enumerate(self.rules):
            f = r.row_pass(f"{tag}_{i}")
            flags.append(F.lit(True) if f is None else F.coalesce(f, F.lit(False)))
        return self._combine(flags)

    def metric(self, tag, ctx):
        if self.method == "ROW":
            return _ratio(_count_true(self.row_pass(tag)), F.count(F.lit(1)))
        return F.lit(None).cast("double")

    def sub_verdicts(self, tag, ctx) -> list[Column]:
        return [r.verdict(r.metric(f"{tag}_{i}", ctx)) for i, r in enumerate(self.rules)]

    def verdict(self, metric):  # COLUMN verdicts are built in evaluate()
        return metric == F.lit(1.0)


# ---------------------------------------------------------------------------------------------
# Evaluation
# ---------------------------------------------------------------------------------------------


@dataclass
class EvalContext:
    columns: list[str]
    sources: Mapping[str, DataFrame]
    scalars: dict[str, float | None] = field(default_factory=dict)
    groups: list[str] = field(default_factory=list)


@dataclass
class Evaluation:
    """Result of :func:`evaluate`: the flagged rows and the per-rule outcomes."""

    rules: list[Rule]
    tags: list[str]
    prepared: DataFrame
    flagged: DataFrame
    outcomes: DataFrame
    base_columns: list[str]


def _absent(names: Sequence[str], columns: Sequence[str]) -> list[str]:
    """Those of ``names`` that no column has, in any case, as Spark resolves them."""
    known = {c.lower() for c in columns}
    return [name for name in names if name.lower() not in known]


def _missing(rule: Rule, columns: Sequence[str]) -> list[str]:
    return _absent(rule.columns(), columns)


def check_sources(rules: Sequence[Rule], sources: Mapping[str, DataFrame] | None) -> None:
    """Raise before any job runs when a rule names a source that was not supplied."""
    known = set(sources or {})
    for rule in rules:
        for s in rule.sources():
            if s not in known:
                raise ValueError(f"rule {rule.text!r} names unknown source {s!r}; known: {sorted(known)}")


def _sql_rules(rule: Rule, tag: str) -> list[tuple[str, CustomSql]]:
    """The scalar SQL rules in ``rule``, itself or nested in composites, with their tags."""
    if isinstance(rule, Composite):
        return [found for i, r in enumerate(rule.rules) for found in _sql_rules(r, f"{tag}_{i}")]
    return [(tag, rule)] if isinstance(rule, CustomSql) else []


def evaluate(
    df: DataFrame,
    rules: Sequence[Rule],
    sources: Mapping[str, DataFrame] | None = None,
    group_by: Sequence[str] = (),
) -> Evaluation:
    """Evaluate ``rules`` on ``df``: row flags on ``flagged`` and one outcome row per rule.

    With ``group_by`` every group (for example each landing day) is checked as its own table
    in the same pass: metrics aggregate per group, uniqueness holds within a group, and the
    outcomes carry the group columns. Scalar SQL rules need a whole table and are refused.
    """
    rules = list(rules)
    check_sources(rules, sources)
    if group_by and any(_sql_rules(r, "") for r in rules):
        raise ValueError("CustomSql rules cannot be evaluated per group")
    spark = df.sparkSession
    base_columns = list(df.columns)
    ctx = EvalContext(columns=base_columns, sources=dict(sources or {}), groups=list(group_by))
    tags = [f"__q{i}" for i in range(len(rules))]

    prepared = df
    for rule, tag in zip(rules, tags):
        if _missing(rule, base_columns):
            continue
        for sql_tag, sql_rule in _sql_rules(rule, tag):
            ctx.scalars[sql_tag] = sql_rule.scalar(spark, df)
        prepared = rule.prepare(prepared, ctx, tag)

    flag_cols = []
    for rule, tag in zip(rules, tags):
        flag = None if _missing(rule, base_columns) else rule.row_pass(tag)
        flag_cols.append((flag if flag is not None else F.lit(None).cast("boolean")).alias(tag))
    flagged = prepared.select(*[_col(c) for c in base_columns], *flag_cols)

    # One aggregation computes every metric (helper columns are still available on ``prepared``).
    metric_cols = []
    for rule, tag in zip(rules, tags):
        m = F.lit(None).cast("double") if _missing(rule, base_columns) else rule.metric(tag, ctx)
        metric_cols.append(m.cast("double").alias(tag))
        if isinstance(rule, Composite) and rule.method == "COLUMN" and not _missing(rule, base_columns):
            for j, v in enumerate(rule.sub_verdicts(tag, ctx)):
                metric_cols.append(v.alias(f"{tag}_v{j}"))
    metrics = prepared.groupBy(*[_col(g) for g in group_by]).agg(*metric_cols) if group_by else prepared.agg(*metric_cols)

    entries = []
    for rule, tag in zip(rules, tags):
        missing = _missing(rule, base_columns)
        m = F.col(tag)
        if missing:
            passed = F.lit(False)
            reason = F.lit(f"column(s) {', '.join(missing)} not found")
        elif isinstance(rule, Composite) and rule.method == "COLUMN":
            verdicts = [F.coalesce(F.col(f"{tag}_v{j}"), F.lit(False)) for j in range(len(rule.rules))]
            passed = rule._combine(verdicts)
            reason = F.lit("combined rule verdicts failed")
        else:
            passed = F.coalesce(rule.verdict(m), F.lit(False))
            if isinstance(rule, ColumnExists):
                reason = F.lit(rule.reason(ctx))
            else:
                reason = F.concat(F.lit("metric "), F.coalesce(m.cast("string"), F.lit("null")), F.lit(" does not meet the rule"))
        entries.append(
            F.struct(
                F.lit(rule.text).alias("rule"),
                F.when(passed, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("outcome"),
                m.alias("metric"),
                F.when(passed, F.lit(None).cast("string")).otherwise(reason).alias("failure_reason"),
            )
        )
    outcomes = metrics.select(*[_col(g) for g in group_by], F.inline(F.array(*entries)))
    return Evaluation(rules=rules, tags=tags, prepared=prepared, flagged=flagged, outcomes=outcomes, base_columns=base_columns)


def rule_outcomes(df: DataFrame, rules: Sequence[Rule], sources: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row per rule: ``rule, outcome, metric, failure_reason``."""
    return evaluate(df, rules, sources).outcomes


def row_verdicts(evaluation: Evaluation) -> DataFrame:
    """Rows of an evaluation with ``rules_passed``, ``rules_failed``, ``rules_skipped`` and
    ``quality_result``; the row count never changes.

    Lists hold row-level rule labels in ruleset order, joined by commas (empty when none).
    Table-level rules are skipped for rows.
    """
    passed, failed, skipped = [], [], []
    for rule, tag in zip(evaluation.rules, evaluation.tags):
        flag = F.col(tag)
        label = F.lit(rule.label)
        passed.append(F.when(flag, label))
        failed.append(F.when(~flag, label))
        skipped.append(F.when(flag.isNull(), label))
    failed_list = F.concat_ws(",", F.array_compact(F.array(*failed)))
    return evaluation.flagged.select(
        *[_col(c) for c in evaluation.base_columns],
        F.concat_ws(",", F.array_compact(F.array(*passed))).alias("rules_passed"),
        failed_list.alias("rules_failed"),
        F.concat_ws(",", F.array_compact(F.array(*skipped))).alias("rules_skipped"),
        F.when(failed_list == "", F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("quality_result"),
    )


def row_outcomes(df: DataFrame, rules: Sequence[Rule], sources: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Every input row with its verdict columns (see :func:`row_verdicts`)."""
    return row_verdicts(evaluate(df, rules, sources))


def require_column_count(df: DataFrame, cond: Condition) -> None:
    """Raise when ``df`` does not have the expected number of columns (checked before a write)."""
    n = len(df.columns)
    if not bool(eval_condition(cond, float(n))):
        raise ValueError(f"column count {n} does not satisfy ColumnCount {cond.text()}")


def eval_condition(cond: Condition, value: float | None) -> bool:
    """Evaluate a condition on a Python number (for checks made on the driver, such as column counts); null fails."""
    if value is None:
        return False
    if cond.op == "eq":
        return value == cond.value
    if cond.op == "gt":
        return value > cond.value
    if cond.op == "ge":
        return value >= cond.value
    if cond.op == "lt":
        return value < cond.value
    if cond.op == "le":
        return value <= cond.value
    if cond.inclusive:
        return cond.value <= value <= cond.upper
    return cond.value < value < cond.upper


def publish_results(outcomes: DataFrame, path: str, context: str, run_id: str) -> None:
    """Store a run's outcomes under ``context=<context>/run_id=<run_id>`` (re-running replaces it)."""
    (
        outcomes.withColumn("context", F.lit(context))
        .withColumn("run_id", F.lit(run_id))
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("context", "run_id")
        .parquet(path)
    )


# ---------------------------------------------------------------------------------------------
# Checks with severities
# ---------------------------------------------------------------------------------------------


@dataclass
class Check:
    """A named group of constraints with a level (``Warning`` or ``Error``)."""

    name: str
    level: str
    constraints: Sequence[Rule]


def check_report(df: DataFrame, checks: Sequence[Check], sources: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """One row per constraint: ``check, check_level, check_status, constraint, constraint_status,
    constraint_message``. A check's status is ``Success`` when all its constraints succeed, else
    its level. Messages are empty on success."""
    frames = []
    for check in checks:
        ev = evaluate(df, check.constraints, sources)
        labels = F.create_map(*[x for r in check.constraints for x in (F.lit(r.text), F.lit(r.label))])
        out = ev.outcomes.select(
            F.lit(check.name).alias("check"),
            F.lit(check.level).alias("check_level"),
            labels[F.col("rule")].alias("constraint"),
            F.when(F.col("outcome") == PASSED, F.lit("Success")).otherwise(F.lit("Failure")).alias("constraint_status"),
            F.coalesce(F.col("failure_reason"), F.lit("")).alias("constraint_message"),
        )
        frames.append(out)
    report = frames[0]
    for f in frames[1:]:
        report = report.unionByName(f)
    all_ok = F.min(F.when(F.col("constraint_status") == "Success", 1).otherwise(0)).over(Window.partitionBy("check"))
    return report.select(
        "check",
        "check_level",
        F.when(all_ok == 1, F.lit("Success")).otherwise(F.col("check_level")).alias("check_status"),
        "constraint",
        "constraint_status",
        "constraint_message",
    )


def quality_gate(report: DataFrame) -> str:
    """``Fail`` when any constraint has status ``Failure``, else ``Pass``. Never raises."""
    failures = report.agg(F.count_if(F.col("constraint_status") == "Failure")).first()[0]
    return "Fail" if failures else "Pass"


# ---------------------------------------------------------------------------------------------
# Profiling and rule recommendation
# ---------------------------------------------------------------------------------------------


def profile(df: DataFrame, columns: Sequence[str] | None = None, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Column statistics: ``column_name, rows, nulls, distinct_values, min_value, max_value,
    min_length, max_length``; an empty table gives no rows.

    All but the exact distinct counts come from one plain aggregation of the rows. Distinct counts
    reduce (column, value) pairs before any exchange, so no column's values are ever gathered in
    one task; ``approximate`` uses HyperLogLog++ instead (relative error ``rsd``). Lengths and
    min/max refer to the text form of each value; for non-text columns use the ``is_text`` column
    to blank them.
    """
    columns = list(columns or df.columns)

    def facts(position: int, name: str) -> Column:
        text = _col(name).cast("string")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("position"),
            F.count(F.lit(1)).alias("rows"),
            (F.count(F.lit(1)) - F.count(text)).alias("nulls"),
            (F.approx_count_distinct(text, rsd) if approximate else F.lit(0)).cast("double" if approximate else "long").alias("distinct_values"),
            F.min(text).alias("min_value"),
            F.max(text).alias("max_value"),
            F.min(F.char_length(text)).alias("min_length"),
            F.max(F.char_length(text)).alias("max_length"),
            F.lit(isinstance(df.schema[name].dataType, T.StringType)).alias("is_text"),
        )

    stats = df.agg(F.array(*(facts(n, c) for n, c in enumerate(columns))).alias("columns")).select(F.inline("columns")).where("rows > 0")
    if not approximate:
        pairs = F.array(*(F.struct(F.lit(c).alias("column_name"), _col(c).cast("string").alias("value")) for c in columns))
        values = df.select(F.inline(pairs)).where("value is not null").distinct()
        distinct = values.groupBy("column_name").agg(F.count("*").alias("found"))
        stats = stats.join(distinct, "column_name", "left").withColumn("distinct_values", F.coalesce("found", F.lit(0))).drop("found")
    return stats.orderBy("position").drop("position")


@dataclass
class ColumnFacts:
    name: str
    is_text: bool
    rows: int
    non_null: int
    distinct: int
    min_len0: int | None
    max_len0: int | None
    non_negative: int
    values: list[str] | None


def column_facts(df: DataFrame, max_values: int = 10) -> list[ColumnFacts]:
    """Per-column facts that rule recommendation needs, computed with two aggregations.

    Only per-column summaries reach the driver; value lists are gathered only for columns
    with at most ``max_values`` distinct values.
    """
    columns = list(df.columns)
    text_cols = [c for c in columns if isinstance(df.schema[c].dataType, T.StringType)]
    cells = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        _col(c).cast("string").alias("value"),
                        text_length(_col(c)).alias("len0"),
                        reads_non_negative(_col(c), df.schema[c].dataType).alias("nonneg"),
                    )
                    for c in columns
                ]
            )
        ).alias("cell")
    ).select("cell.*")
    per_value = cells.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("len0").alias("min_len0"),
        F.max("len0").alias("max_len0"),
        F.max(F.col("nonneg").cast("int")).alias("nonneg"),
    ).cache()
    try:
        stats = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
            F.count("value").alias("distinct"),
            F.min("min_len0").alias("min_len0"),
            F.max("max_len0").alias("max_len0"),
            F.sum(F.when(F.col("value").isNotNull() & (F.col("nonneg") == 1), F.col("n")).otherwise(0)).alias("non_negative"),
        ).collect()
        by_name = {r["column_name"]: r for r in stats}
        small = [c for c in columns if c in by_name and 1 <= by_name[c]["distinct"] <= max_values]
        values: dict[str, list[str]] = {}
        if small:
            for r in (
                per_value.where(F.col("column_name").isin(small) & F.col("value").isNotNull())
                .groupBy("column_name")
                .agg(F.collect_list("value").alias("vals"))
                .collect()
            ):
                values[r["column_name"]] = r["vals"]
    finally:
        per_value.unpersist()
    facts = []
    for c in columns:
        r = by_name.get(c)
        if r is None:  # empty table
            facts.append(ColumnFacts(c, c in text_cols, 0, 0, 0, None, None, 0, None))
            continue
        vals = values.get(c)
        facts.append(
            ColumnFacts(
                name=c,
                is_text=c in text_cols,
                rows=int(r["rows"]),
                non_null=int(r["non_null"]),
                distinct=int(r["distinct"]),
                min_len0=r["min_len0"],
                max_len0=r["max_len0"],
                non_negative=int(r["non_negative"]),
                values=sorted(vals, key=lambda s: [ord(ch) for ch in s]) if vals is not None else None,
            )
        )
    return facts


def recommend_rules(df: DataFrame, max_values: int = 10) -> list[Rule]:
    """Propose rules the table satisfies.

    For every column: ``IsComplete`` when it has no null, ``IsUnique`` when no non-null value
    occurs twice, ``IsPrimaryKey`` when both hold. For text columns also ``ColumnLength``
    between the shortest length minus one and the longest plus one (null as length 0),
    ``IsNonNegative`` when every non-null value reads as a number at least 0 and one exists,
    and ``IsContainedIn`` when there are 1 to ``max_values`` distinct non-null values.
    """
    rules: list[Rule] = []
    for f in column_facts(df, max_values):
        complete = f.non_null == f.rows
        unique = f.distinct == f.non_null
        if complete:
            rules.append(IsComplete(column=f.name))
        if unique:
            rules.append(IsUnique(keys=[f.name]))
        if complete and unique:
            rules.append(IsPrimaryKey(keys=[f.name]))
        if f.is_text:
            if f.min_len0 is not None:
                rules.append(ColumnLength(column=f.name, cond=between(f.min_len0 - 1, f.max_len0 + 1)))
            if f.non_null > 0 and f.non_negative == f.non_null:
                rules.append(IsNonNegative(column=f.name))
            if f.values:
                rules.append(IsContainedIn(column=f.name, values=f.values))
    return rules


def rules_frame(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """A ruleset as rows of ``column_name, rule``."""
    rows = [((r.columns() or [None])[0], r.text) for r in rules]
    return spark.createDataFrame(rows, "column_name STRING, rule STRING")


RULE_KINDS = {
    kind.__name__: kind
    for kind in (
        RowCount, ColumnCount, ColumnExists, CustomSql, Completeness, IsComplete, IsUnique, IsPrimaryKey,
        ColumnLength, IsNonNegative, IsContainedIn, ReferentialIntegrity, Composite,
    )
}
RULESET_SCHEMA = "position INT, rule STRING, settings STRING, ruleset STRING"


def _settings(value):
    """A rule or condition as plain values: its fields, and its kind under ``kind``."""
    if isinstance(value, (Rule, Condition)):
        return {"kind": type(value).__name__, **{f.name: _settings(getattr(value, f.name)) for f in fields(value)}}
    return [_settings(v) for v in value] if isinstance(value, (list, tuple)) else value


def _from_settings(value):
    if isinstance(value, dict):
        kind = {**RULE_KINDS, "Condition": Condition}[value["kind"]]
        return kind(**{name: _from_settings(v) for name, v in value.items() if name != "kind"})
    return [_from_settings(v) for v in value] if isinstance(value, list) else value


def store_ruleset(spark: SparkSession, folder: str, name: str, rules: Sequence[Rule]) -> None:
    """Keep ``rules`` under ``name`` in the folder of rulesets, in place of an earlier one of that name."""
    rows = [(n, rule.text, json.dumps(_settings(rule)), name) for n, rule in enumerate(rules)]
    (
        spark.createDataFrame(rows, RULESET_SCHEMA)
        .coalesce(1)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ruleset")
        .parquet(folder)
    )


def load_ruleset(spark: SparkSession, folder: str, name: str) -> list[Rule]:
    """The rules stored under ``name``, in their order; raises ``ValueError`` for an unknown name."""
    stored = spark.read.schema(RULESET_SCHEMA).parquet(folder)
    rows = stored.where(F.col("ruleset") == name).orderBy("position").collect()
    if not rows:
        known = sorted(r.ruleset for r in stored.select("ruleset").distinct().collect())
        raise ValueError(f"unknown ruleset {name!r}; known: {known}")
    return [_from_settings(json.loads(r.settings)) for r in rows]


def results_trend(results: DataFrame) -> DataFrame:
    """Pass rate of each rule per context and UTC day, beside its rate on the latest earlier day.

    A run is a context and ``run_id``; of a rule that a run published again, the latest outcome
    counts. Outcomes shrink to one row per day before the window orders them.
    """
    latest = results.groupBy("context", "run_id", "rule").agg(F.max(F.struct("evaluated_at", "outcome")).alias("last"))
    daily = latest.groupBy("context", "rule", F.to_date("last.evaluated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(F.col("last.outcome") == PASSED).alias("passed")
    )
    rated = daily.withColumn("pass_rate", F.col("passed") / F.col("runs"))
    return rated.withColumn("previous_pass_rate", F.lag("pass_rate").over(Window.partitionBy("context", "rule").orderBy("day")))
