"""Test helpers for building small synthetic corpora."""

import random
import re

from pyspark.sql.functions import lit

from payglass.cluster import create_local_df

# Names that the operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = """doc digest start end data anchor spans fingerprint component component_id cell score lang_pred words row
    size draw rank target copies whole rest kept n_words anomaly host path rule verdict block leaves norm ids offset
    kept_bytes n_sentences _ ___ a.b""".split()


def make_documents(spark, rows):
    """Build a multi-partition DataFrame from ``(doc_id, text)`` pairs, with extra columns whose names conflict."""
    return with_conflicting_columns(
        create_local_df(spark, list(rows), "doc_id long, text string")
    ).repartition(3)


def with_conflicting_columns(df):
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def generate_text(seed, n_words, syllables="ka lo mi nu pe ra si to vu"):
    """Generate seeded random text from ``syllables``, with ten words per sentence."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def split_words(text):
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_no_python_stage(df):
    """Assert that the physical plan has no Python stage."""
    assert not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )
