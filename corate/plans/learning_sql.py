"""Reference SQL for the only query in ``learning`` that has a closed form."""

from corate.plans import inputs_sql as sql


def _bias_update_sql(group_key: str, join_key: str, fixed_biases: str) -> str:
    return f"""
    SELECT {group_key}, count(*) AS num_ratings, sum(rest - bias) / (count(*) + 10) AS bias
    FROM centered JOIN {fixed_biases} USING ({join_key}) GROUP BY {group_key}"""


def _build_iteration_ctes(num_iterations: int) -> dict[str, str]:
    ctes = {}
    for i in range(num_iterations):
        ctes[f"items{i + 1}"] = _bias_update_sql("item", "user_id", f"users{i}")
        ctes[f"users{i + 1}"] = _bias_update_sql("user_id", "item", f"items{i + 1}")
    return ctes


RATING_BIAS_BASELINE = sql.with_ctes(
    """
    SELECT 'item' AS kind, item AS id, num_ratings, bias FROM items10
    UNION ALL SELECT 'user', * FROM users10""",
    centered=f"SELECT *, rating - avg(rating) OVER () AS rest FROM ({sql.SHOP_RATINGS})",
    users0="SELECT DISTINCT user_id, 0 AS bias FROM centered",
    **_build_iteration_ctes(10),
)
