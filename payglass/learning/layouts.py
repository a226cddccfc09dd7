"""Infer which columns of a release hold name, agency, label, flag and recurring pay, training on the known layouts.

Each column's features are binned statistics of its values, its most frequent leading words, and the trigrams of its
header. Naive Bayes then estimates the odds of each role. A portal's own columns are excluded from the training counts
when it is scored (leave-one-portal-out), so known portals are treated like new ones and serve to evaluate the model.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    count_if,
    desc,
    explode,
    lit,
    max_by,
    regexp_substr,
)

from payglass.cluster import run_concurrently, create_local_df, materialize, stage
from payglass.functions.text import fold_case_and_accents, char_ngrams
from payglass.operators.versions import top_k_per_group
from payglass.sources.layouts import Layout

# Layout fields that map to each role, in order of precedence.
ROLE_FIELDS = {
    "name": ["staff_name"],
    "agency": ["agency"],
    "label": ["label"],
    "flag": ["flag"],
    "pay": ["salary", "gross", "amount", "monthly_pay"],
}

# Across all releases, a portal's pay tables form one pool and its registers another. Columns are keyed by header.
_TABLE_KEY = ["is_new", "portal", "part"]
_COLUMN_KEY = [*_TABLE_KEY, "header"]
_TABLE_WINDOW = f"PARTITION BY {', '.join(_TABLE_KEY)}"

# Additive smoothing, so that a single unseen feature cannot rule out a role.
_SMOOTHING = 0.05

_WORDS_PER_COLUMN = 5


def infer_layouts(rows: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Return the inferred and configured column for each pool and role.

    The inferred column is the most likely candidate, or null if none exceeds the confidence threshold.
    ``rows`` comes from ``payglass.sources.pools``, with ``is_new`` set for portals that ``layouts`` does not describe.
    """
    cells_df = rows.selectExpr(
        *_TABLE_KEY, "inline(arrays_zip(columns, cells)) AS (header, cell)"
    ).dropna(subset="header")
    value_counts_df, configured_df = run_concurrently(
        rows.sparkSession,
        [
            lambda: stage(
                cells_df.groupBy(
                    *_COLUMN_KEY, F.expr("nullif(cell, '') AS cell")
                ).count()
            ),
            lambda: stage(_get_configured_columns(rows, layouts)),
        ],
    )
    known_roles_df = configured_df.selectExpr(
        *_TABLE_KEY, "configured_column AS header", "role AS known_role"
    ).dropDuplicates(_COLUMN_KEY)
    features_df = _with_features(
        _with_leading_words(
            _compute_column_statistics(value_counts_df), value_counts_df
        )
    )
    columns_df = materialize(features_df.join(known_roles_df, _COLUMN_KEY, "left"))
    # Roles are mutually exclusive, so normalize each column's odds over all roles plus "none" (softmax).
    confidence_expr = f"exp(log_odds) / (1 + sum(exp(log_odds)) OVER (PARTITION BY {', '.join(_COLUMN_KEY)}))"
    candidates_df = (
        _with_log_odds(columns_df, list(layouts))
        .withColumn("confidence", F.expr(confidence_expr))
        .filter("confidence > 0.5")
    )
    inferred_df = candidates_df.groupBy(*_TABLE_KEY, "role").agg(
        F.expr("max(struct(log_odds, header)).header AS inferred_column")
    )
    return configured_df.join(inferred_df, [*_TABLE_KEY, "role"], "left").selectExpr(
        "is_new",
        "portal",
        "part AS table_kind",
        "role",
        "inferred_column",
        "configured_column",
    )


def _get_configured_columns(
    rows: DataFrame, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Return the ``configured_column`` for each pool and role, resolving positions against the pool's last file."""
    column_mappings = [
        (
            False,
            portal,
            part_name,
            role,
            *(
                (column_ref.upper(), None)
                if isinstance(column_ref, str)
                else (None, column_ref)
            ),
        )
        for portal, layout in layouts.items()
        for part_name, part in layout.parts.items()
        for role, fields in ROLE_FIELDS.items()
        for column_ref in [
            part.fields[field] for field in fields if field in part.fields
        ][:1]
    ]
    schema = "is_new boolean, portal string, part string, role string, name string, position int"
    files_df = rows.select(*_TABLE_KEY, "file_id", "columns").distinct()
    pools_df = files_df.groupBy(*_TABLE_KEY).agg(
        max_by("columns", "file_id").alias("columns")
    )
    pool_roles_df = pools_df.withColumn("role", explode(lit(list(ROLE_FIELDS)))).join(
        create_local_df(rows.sparkSession, column_mappings, schema),
        [*_TABLE_KEY, "role"],
        "left",
    )
    return pool_roles_df.selectExpr(
        *_TABLE_KEY, "role", "nvl(name, get(columns, position)) AS configured_column"
    )


def _compute_column_statistics(value_counts_df: DataFrame) -> DataFrame:
    """Compute summary statistics for each column. Regexes are evaluated only once per distinct value."""
    parsed_df = value_counts_df.selectExpr(
        "*",
        "if(cell IS NULL, 0, count) AS n",
        r"try_cast(replace(regexp_substr(cell, r'\A *-?[0-9]{1,15}[.,][0-9]+ *\z'), ',', '.') AS double) AS money",
    )
    metric_exprs = {
        "length": "length(cell)",
        "n_spaces": "regexp_count(trim(cell), ' +')",
        "letter_share": r"int(cell RLIKE r'\p{L}')",
        "money_share": "int(money IS NOT NULL)",
        "log_money": "log10(1 + abs(money))",
    }
    stats_df = parsed_df.groupBy(*_COLUMN_KEY).agg(
        F.expr("sum(n) AS n_filled"),
        F.expr("count_if(n > 0) AS n_values"),
        *(
            F.expr(
                f"round(zeroifnull(try_divide(sum(n * {expr}), sum(n))), 6) AS {name}"
            )
            for name, expr in metric_exprs.items()
        ),
    )
    return stats_df.withColumn(
        "fullest", F.expr(f"max(n_filled) OVER ({_TABLE_WINDOW})")
    )


def _with_leading_words(stats_df: DataFrame, value_counts_df: DataFrame) -> DataFrame:
    """Add the most frequent leading ``words``, which distinguish otherwise similar agency, post and label columns."""
    leading_word = regexp_substr(
        fold_case_and_accents(col("cell")), lit(r"\p{L}{3,}")
    ).alias("word")
    word_counts_df = value_counts_df.groupBy(*_COLUMN_KEY, leading_word).agg(
        F.sum("count").alias("n")
    )
    top_words_df = top_k_per_group(
        word_counts_df, _COLUMN_KEY, [desc("n"), "word"], _WORDS_PER_COLUMN, "word_no"
    )
    word_features_df = top_words_df.groupBy(*_COLUMN_KEY).agg(
        F.expr("collect_list('begins with ' || word) AS words")
    )
    return stats_df.join(word_features_df, _COLUMN_KEY)


def _with_features(stats_df: DataFrame) -> DataFrame:
    """Build features relative to each column's kind and table, as absolute sizes vary widely between portals."""
    kind_expr = """CASE
        WHEN n_filled = 0 THEN 'empty'
        WHEN money_share > 0.5 THEN 'money'
        WHEN letter_share < 0.5 THEN 'code'
        WHEN length < 2 THEN 'letter'
        ELSE 'text'
    END"""
    kind_window = f"{_TABLE_WINDOW}, kind"
    feature_exprs = {
        "kind": "''",
        "beside a flag": f"bool_or(kind = 'letter' AND n_values > 1) OVER ({_TABLE_WINDOW})",
        "mostly filled": "n_filled > fullest / 2",
        "length": "floor(log2(length))",
        "spaces": "least(round(n_spaces), 3)",
        "variety": "ceil(3 * ln(n_values) / ln(n_filled + 1))",
        "most varied": f"least(rank() OVER ({kind_window} ORDER BY n_values DESC), 3)",
        "largest": f"least(rank() OVER ({kind_window} ORDER BY log_money DESC, length DESC), 3)",
        "magnitude": "floor(log_money * 1.5)",
    }
    features_sql = ", ".join(
        f"concat(kind, ' {name} ', {expr})" for name, expr in feature_exprs.items()
    )
    features_df = stats_df.withColumn("kind", F.expr(kind_expr)).selectExpr(
        *_COLUMN_KEY,
        f"array({features_sql}) || if(kind = 'text', words, array()) AS traits",
    )
    header_trigrams = char_ngrams(fold_case_and_accents(F.expr("nvl(header, '')")), 3)
    return features_df.withColumn("traits", array_union("traits", header_trigrams))


def _with_log_odds(columns_df: DataFrame, known_portals: list[str]) -> DataFrame:
    """Compute the log odds of each column-role pair. An empty feature added to every column encodes the prior odds."""
    role_features_df = (
        columns_df.withColumn("role", explode(lit(list(ROLE_FIELDS))))
        .withColumn("trait", F.expr("explode(array_append(traits, ''))"))
        .drop("traits")
    )
    is_known = col("portal").isin(known_portals) & ~col("is_new")
    matches_role = F.expr("known_role <=> role")
    portal_counts_df = role_features_df.groupBy("portal", "role", "trait").agg(
        count_if(is_known & matches_role).alias("n_for"),
        count_if(is_known & ~matches_role).alias("n_against"),
    )
    leave_one_out_df = portal_counts_df.selectExpr(
        "portal",
        "role",
        "trait",
        *(
            f"sum({count_col}) OVER (PARTITION BY role, trait) - {count_col} AS {count_col}"
            for count_col in ("n_for", "n_against")
        ),
    )
    priors_df = leave_one_out_df.filter("trait = ''").selectExpr(
        "portal", "role", f"(n_for + {_SMOOTHING}D) / (n_against + 1) AS prior_odds"
    )
    weight_expr = f"""if(trait = '', ln(prior_odds),
        ln((n_for + {_SMOOTHING}D) / (n_against + {_SMOOTHING}D / prior_odds) / prior_odds)) AS weight"""
    weights_df = leave_one_out_df.join(priors_df, ["portal", "role"]).selectExpr(
        "portal", "role", "trait", weight_expr
    )
    weighted_df = role_features_df.join(weights_df, ["portal", "role", "trait"])
    return weighted_df.groupBy(*_COLUMN_KEY, "known_role", "role").agg(
        F.expr("least(round(sum(weight), 6), 500) AS log_odds")
    )
