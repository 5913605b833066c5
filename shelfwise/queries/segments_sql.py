"""Brute-force DuckDB SQL reference implementations of the segment queries."""

from shelfwise.queries.inputs_sql import (
    ELIGIBLE_READERS_CTES,
    PARSED_RATINGS_CTES,
    bin_index,
    bin_bounds,
)


def _z_score(feature: str) -> str:
    stddev = f"stddev_pop({feature}) OVER ()"
    return f"if({stddev} < 1e-12, 0, ({feature} - avg({feature}) OVER ()) / {stddev})"


_POINTS_CTES = f"""{ELIGIBLE_READERS_CTES},
    points AS (
        SELECT *, {_z_score("n_rated")} AS z_rated, {_z_score("avg_rating")} AS z_avg,
               {_z_score("rating_std")} AS z_std
        FROM eligible)"""

_MEMBERS_CTES = f"""{_POINTS_CTES},
    centres(cluster, x, y, z) AS (
        VALUES (0, -0.5, -1, 0), (1, -0.5, 0, 0), (2, -0.5, 1, 0), (3, 1.5, 0, 0)),
    members AS (
        SELECT points.*, cluster,
               sqrt((z_rated - x) ** 2 + (z_avg - y) ** 2 + (z_std - z) ** 2) AS distance
        FROM points, centres
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY distance, cluster) = 1)"""

READER_FEATURES = f"WITH {ELIGIBLE_READERS_CTES} SELECT * FROM features"

READER_POINTS = f"WITH {_POINTS_CTES} SELECT * FROM points"

NEAREST_SEGMENTS = (
    f"WITH {_MEMBERS_CTES} SELECT user_id, cluster, distance FROM members"
)

SEGMENT_PROFILES = f"""
    WITH {_MEMBERS_CTES}
    SELECT cluster, count(*) AS n_users,
           (row_number() OVER (ORDER BY count(*) DESC, cluster))::INTEGER AS size_rank,
           avg(n_rated) AS mean_n_rated, avg(avg_rating) AS mean_avg_rating,
           avg(rating_std) AS mean_rating_std,
           count(*) * (var_pop(z_rated) + var_pop(z_avg) + var_pop(z_std)) AS inertia
    FROM members GROUP BY cluster"""

SEGMENT_PERSONAS = f"""
    WITH marked AS (
        SELECT *, row_number() OVER (ORDER BY mean_n_rated DESC, cluster) = 1 AS is_heavy
        FROM ({SEGMENT_PROFILES}))
    SELECT cluster, n_users, mean_n_rated, mean_avg_rating,
           ['heavy', 'generous', 'mainstream', 'harsh'][
               row_number() OVER (ORDER BY is_heavy DESC, mean_avg_rating DESC, cluster)] AS persona
    FROM marked"""

SCATTER_BINS = f"""
    WITH {_MEMBERS_CTES},
    spans AS (
        SELECT {bin_bounds("n_rated", "x_lo", "x_hi")}, {bin_bounds("avg_rating", "y_lo", "y_hi")}
        FROM members)
    SELECT cluster, {bin_index("n_rated", "x_lo", "x_hi", "50")} AS x_bin,
           {bin_index("avg_rating", "y_lo", "y_hi", "20")} AS y_bin, count(*) AS n_users
    FROM members, spans GROUP BY ALL"""

SEGMENT_TOP_BOOKS = f"""
    WITH {_MEMBERS_CTES},
    scores AS (
        SELECT cluster, isbn, count(*) AS rating_count, avg(rating) AS book_avg,
               avg(rating) * ln(1 + count(*)) AS popularity_score
        FROM ratings JOIN members USING (user_id) WHERE isbn IS NOT NULL AND rating > 0
        GROUP BY cluster, isbn HAVING count(*) >= 20)
    SELECT cluster, (row_number() OVER by_cluster)::INTEGER AS rank, * EXCLUDE (cluster)
    FROM scores WINDOW by_cluster AS (PARTITION BY cluster ORDER BY popularity_score DESC, isbn)
    QUALIFY rank <= 20"""

SEGMENT_SILHOUETTES = f"""
    WITH {_MEMBERS_CTES},
    mean_distances AS (
        SELECT p.user_id, q.cluster AS other,
               avg(sqrt((p.z_rated - q.z_rated) ** 2 + (p.z_avg - q.z_avg) ** 2
                        + (p.z_std - q.z_std) ** 2)) AS d
        FROM members p, members q WHERE p.user_id <> q.user_id GROUP BY ALL),
    per_user AS (
        SELECT cluster, min(d) FILTER (other = cluster) AS a, min(d) FILTER (other <> cluster) AS b,
               coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS s
        FROM members LEFT JOIN mean_distances USING (user_id) GROUP BY user_id, cluster)
    SELECT cluster, count(*) AS n_users, avg(s) AS silhouette,
           (SELECT avg(s) FROM per_user) AS overall
    FROM per_user GROUP BY cluster"""


def _baseline_z_score(feature: str) -> str:
    mean, stddev = (
        f"(SELECT {agg}({feature}) FROM eligible)" for agg in ("avg", "stddev_pop")
    )
    return f"if({stddev} < 1e-12, 0, ({feature} - {mean}) / {stddev})"


SEGMENT_MIGRATIONS = f"""
    WITH {_MEMBERS_CTES}, {PARSED_RATINGS_CTES},
    later AS (
        SELECT user_id, count(line_id) AS n_delivered, count(isbn) AS n_rated,
               avg(rating) AS avg_rating, coalesce(stddev_samp(rating), 0) AS rating_std
        FROM (FROM ratings UNION ALL BY NAME FROM parsed WHERE n_fields <= 3)
        WHERE user_id IS NOT NULL AND EXISTS (FROM eligible)
        GROUP BY user_id HAVING n_rated >= 5 AND avg_rating IS NOT NULL),
    distances AS (
        SELECT user_id, n_delivered, cluster AS cluster_after,
               ({_baseline_z_score("n_rated")} - x) ** 2 + ({_baseline_z_score("avg_rating")} - y) ** 2
               + ({_baseline_z_score("rating_std")} - z) ** 2 AS square
        FROM later, centres)
    SELECT user_id, n_delivered, cluster AS cluster_before, cluster_after
    FROM distances LEFT JOIN members USING (user_id)
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY square, cluster_after) = 1"""
