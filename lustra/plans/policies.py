"""Jobs that check the policy documents against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.functions.text import TOKEN_PATTERN, WHITE_SPACE
from lustra.operators import policies
from lustra.operators.current import current_files
from lustra.operators.documents import parse_documents
from lustra.plans.documents import parsed_sql
from lustra.plans.sql_parts import CUR_FILES
from lustra.sources.feeds import Feeds

# DuckDB's patterns can't look behind, so a mark is set after each end of a sentence and split at.
POLICY_CONFLICTS_SQL = rf"""
WITH {CUR_FILES}, {parsed_sql('cur_files')},
s AS (SELECT path, unnest(string_split(regexp_replace(element_text, '([.!?])[{WHITE_SPACE}]+', '\1' || chr(1), 'g'), chr(1))) AS sentence
    FROM parsed WHERE element_text IS NOT NULL),
w AS (SELECT path, list_transform(regexp_extract_all(sentence, '{TOKEN_PATTERN}'), lambda t: lower(t)) AS words FROM s),
n AS (SELECT path, words, list_filter(words, lambda t: regexp_full_match(t, '[0-9]+')) AS nums FROM w),
v AS (SELECT path, array_to_string(list_transform(words, lambda t: CASE WHEN regexp_full_match(t, '[0-9]+') THEN '#' ELSE t END), ' ') AS statement,
    array_to_string(nums, ' ') AS numbers FROM n WHERE len(nums) > 0 AND len(nums) < len(words)),
r AS (SELECT v.*, modification_time FROM v JOIN cur_files USING (path))
SELECT statement, numbers, COUNT(*) AS sentences, COUNT(DISTINCT path) AS files,
    first(path ORDER BY modification_time DESC, path) AS latest_file, MAX(modification_time) AS latest_change
FROM r WHERE statement IN (SELECT statement FROM v GROUP BY 1 HAVING COUNT(DISTINCT numbers) > 1) GROUP BY 1, 2
"""


def policy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statements that the current policy files make with different numbers, such as two deadlines
    for the same return, with the file that was changed last for each."""
    files = current_files(Feeds(spark, folder).doc_files)
    return policies.policy_conflicts(parse_documents(files), files)
