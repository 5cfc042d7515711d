"""Product categories and their English names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.functions.measures import safe_divide
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import Tables

# Fallback labels for products with no English category, used in sales reports and the catalog respectively.
UNKNOWN = "unknown"
UNCATEGORIZED = "uncategorized"


def with_english_category(df: DataFrame, tables: Tables) -> DataFrame:
    """Add `product_category_name_english`; null where the row's category is null or untranslated."""
    translations = tables["category_translation"].select(
        "product_category_name", "product_category_name_english"
    )
    return skew_join(df, translations, "product_category_name")


def get_catalog_products(tables: Tables) -> DataFrame:
    """Return every product with its English category as `translated_name`, defaulting to `UNCATEGORIZED`."""
    translated_name = F.coalesce("product_category_name_english", F.lit(UNCATEGORIZED))
    products = with_english_category(tables["products"], tables).withColumn(
        "translated_name", translated_name
    )
    return products.drop("product_category_name_english")


def compute_uncategorized_share(tables: Tables) -> DataFrame:
    """Return one row with the count and percentage of products missing a category or its translation."""
    uncategorized_count = F.count_if(F.isnull("product_category_name_english"))
    no_category_count = F.count_if(F.isnull("product_category_name"))
    return with_english_category(tables["products"], tables).agg(
        F.count("*").alias("products_count"),
        no_category_count.alias("no_category"),
        (uncategorized_count - no_category_count).alias("no_translation"),
        uncategorized_count.alias("uncategorized_count"),
        safe_divide(uncategorized_count * 100, F.count("*")).alias(
            "uncategorized_percent"
        ),
    )
