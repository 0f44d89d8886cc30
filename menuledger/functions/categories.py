"""Map venue-specific menu categories to the five standard courses."""

import difflib

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

UNCATEGORIZED = "Uncategorized"

# Standard course -> lower-case aliases.
COURSE_ALIASES = {
    "Starters": ("starter", "starters", "appetizer", "appetizers"),
    "Mains": ("main", "mains", "main dish", "main dishes", "entree", "entrees"),
    "Desserts": ("dessert", "desserts", "sweet", "sweets"),
    "Sides": ("side", "sides", "side dish", "side dishes"),
    "Drinks": ("drink", "drinks", "beverage", "beverages"),
}
COURSES = tuple(COURSE_ALIASES)

# Minimum Ratcliff-Obershelp similarity for a label to fuzzy-match an alias.
MIN_SIMILARITY = 0.8


def standardise_category(label: Column) -> Column:
    """Map a whitespace-trimmed label to a struct of ``category`` and ``match_type``.

    ``match_type`` is 'blank', 'alias', 'fuzzy', or 'kept' for a venue-specific category, which is title-cased.
    Blanks and aliases are resolved in SQL. Spark has no built-in for the similarity measure, so a pandas UDF resolves
    each remaining distinct label once per batch. The UDF is a closure so that executors do not need the package.
    """
    alias_to_course = {
        alias: course for course, aliases in COURSE_ALIASES.items() for alias in aliases
    }

    def fuzzy_match(text: str) -> tuple[str, str]:
        matches = difflib.get_close_matches(
            text, alias_to_course, n=1, cutoff=MIN_SIMILARITY
        )
        return (
            (alias_to_course[matches[0]], "fuzzy")
            if matches
            else (text.title(), "kept")
        )

    @F.pandas_udf("category string, match_type string")
    def resolve_categories(labels: pd.Series) -> pd.DataFrame:
        resolved = {text: fuzzy_match(text.lower()) for text in set(labels)}
        return pd.DataFrame(
            [resolved[text] for text in labels], columns=["category", "match_type"]
        )

    lookup = {
        "": (UNCATEGORIZED, "blank"),
        **{alias: (course, "alias") for alias, course in alias_to_course.items()},
    }
    map_entries = ", ".join(
        f"'{text}', named_struct('category', '{category}', 'match_type', '{match_type}')"
        for text, (category, match_type) in lookup.items()
    )
    text = F.make_valid_utf8(F.coalesce(label, F.lit("")))
    exact_match = F.try_element_at(F.expr(f"map({map_entries})"), F.lower(text))
    return F.coalesce(
        exact_match,
        resolve_categories(F.when(exact_match.isNull(), text).otherwise("")),
    )
