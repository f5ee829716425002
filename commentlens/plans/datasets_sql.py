"""DuckDB reference SQL for the contents of an exported dataset."""

from commentlens.plans.enrichment_sql import ENRICHED_COMMENTS_SQL
from commentlens.plans.scoring_sql import with_polarity

_KEPT_COMMENTS = f"""
SELECT DISTINCT comment_id, original_comment AS comment, translated_comment FROM ({ENRICHED_COMMENTS_SQL})
"""

DATASET_RECORDS_SQL = f"""
SELECT row_number() OVER (ORDER BY comment_id) AS record_no, comment_id, comment, translated_comment,
       scored AS sentiment
FROM ({with_polarity(_KEPT_COMMENTS, "translated_comment")})
"""
