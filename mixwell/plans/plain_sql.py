"""DuckDB reference queries for the jobs with exact results, using the same input tables.

The tests check that each job's output exactly matches its reference query.
"""

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_WHITESPACE_SQL = "' ' || chr(9) || chr(13)"

_PARSE_NUMBERS_SQL = f"""
    list_transform(fields, lambda field: CASE
        WHEN regexp_full_match(trim(field, {_WHITESPACE_SQL}), '{_NUMBER_PATTERN}')
        THEN try_cast(trim(field, {_WHITESPACE_SQL}) AS DOUBLE)
    END)
"""
_FINITE_COUNT_SQL = "len(list_filter(features, lambda entry: isfinite(entry)))"

PARSED_LINES_SQL = rf"""
    WITH trimmed AS (
        SELECT line_id, file_name, trim(coalesce(line_text, ''), {_WHITESPACE_SQL}) AS text
        FROM vector_lines
    ), split AS (
        SELECT *, CASE
            WHEN text = '' THEN []
            WHEN contains(text, ',') THEN string_split(text, ',')
            ELSE string_split_regex(text, '[ \t\r]+')
        END AS fields FROM trimmed
    ), judged AS (
        SELECT *, {_PARSE_NUMBERS_SQL} AS features, CASE
            WHEN len(fields) = 0 THEN 'blank'
            WHEN {_FINITE_COUNT_SQL} < len(fields) THEN 'bad_number'
            WHEN len(fields) != 3 THEN 'wrong_length'
            ELSE 'ok'
        END AS status FROM split
    )
    SELECT line_id, file_name, status, len(fields)::INTEGER AS n_fields,
        CASE status WHEN 'ok' THEN features[1] END AS x0,
        CASE status WHEN 'ok' THEN features[2] END AS x1,
        CASE status WHEN 'ok' THEN features[3] END AS x2
    FROM judged
"""

VECTOR_PROFILE_SQL = f"""
    WITH lists AS (
        SELECT 'points' AS table_name, features FROM points
        UNION ALL SELECT 'wide_points', features FROM wide_points
        UNION ALL SELECT 'embeddings', embedding::DOUBLE[] FROM embeddings
    ), counted AS (
        SELECT *, coalesce(len(features), -1)::INTEGER AS dim, list_count(features) AS present,
            {_FINITE_COUNT_SQL} AS finite, dim > 0 AND finite = dim AS clean
        FROM lists
    )
    SELECT table_name, dim, count(*) AS n_rows,
        count(*) FILTER (present < dim) AS n_with_null,
        count(*) FILTER (finite < present) AS n_non_finite,
        count(*) FILTER (clean) AS n_clean,
        count(DISTINCT list_transform(features, lambda entry: entry + 0)) FILTER (clean)
            AS n_distinct
    FROM counted GROUP BY table_name, dim
"""

REPORT_MODELS_SQL = f"""
    WITH lines AS (
        SELECT report_id, line_no, {_PARSE_NUMBERS_SQL} AS features
        FROM (SELECT DISTINCT *, string_split(line_text, ',') AS fields FROM report_lines)
        WHERE {_FINITE_COUNT_SQL} = len(features)
    ), shapes AS (
        SELECT report_id, a.features AS weights, len(a.features) AS k, len(b.features) AS d
        FROM lines a JOIN lines b USING (report_id) WHERE a.line_no = 1 AND b.line_no = 2
    ), sound AS (
        SELECT report_id, weights, features,
            (line_no - 2) // (1 + d) AS component, (line_no - 2) % (1 + d) - 1 AS i
        FROM lines JOIN shapes USING (report_id)
        WHERE line_no BETWEEN 2 AND 1 + k * (1 + d) AND len(features) = d
        QUALIFY count(*) OVER (PARTITION BY report_id) = k * (1 + d)
    )
    SELECT report_id, component::INTEGER AS component, cov.i::INTEGER AS i,
        (generate_subscripts(cov.features, 1) - 1)::INTEGER AS j,
        cov.weights[component + 1] AS weight, mean.features[cov.i + 1] AS mean_i,
        unnest(cov.features) AS cov_ij
    FROM sound cov JOIN sound mean USING (report_id, component) WHERE cov.i >= 0 AND mean.i = -1
"""

_MODEL_LINES_SQL = (
    "[weights] || flatten(list_transform(means, lambda mean, c: [mean] || covs[c]))"
)

MODEL_TEXT_FIELDS_SQL = f"""
    WITH lines AS (
        SELECT model_id, generate_subscripts(text, 1) AS line_no, unnest(text) AS numbers
        FROM (SELECT model_id, {_MODEL_LINES_SQL} AS text FROM source_models)
    )
    SELECT model_id, line_no::INTEGER AS line_no,
        (generate_subscripts(numbers, 1) - 1)::INTEGER AS field_no, unnest(numbers) AS value
    FROM lines
"""

# Score each 3-dimensional vector by its log joint density, up to constants, using the chain rule
# to condition each feature on the preceding ones.
_CURRENT_CLUSTERS_SQL = f"""
    WITH components AS (
        SELECT generate_subscripts(weights, 1) - 1 AS component,
            unnest(weights) AS weight, unnest(means) AS m, unnest(covs) AS c
        FROM mixture_models WHERE model_name = 'current'
    ), candidates AS (
        SELECT point_id, features, unnest((SELECT list(components) FROM components), max_depth := 2)
        FROM points WHERE len(features) = 3 AND {_FINITE_COUNT_SQL} = 3
    ), scored AS (
        SELECT point_id, features, component,
            c[1][1] AS v1, c[2][1] / v1 AS s21, c[3][1] / v1 AS s31,
            c[2][2] - s21 * c[2][1] AS v2, (c[3][2] - s31 * c[2][1]) / v2 AS s32,
            c[3][3] - s31 * c[3][1] - s32 * s32 * v2 AS v3,
            features[1] - m[1] AS e1, features[2] - m[2] - s21 * e1 AS e2,
            features[3] - m[3] - s31 * e1 - s32 * e2 AS e3,
            2 * ln(weight) - ln(v1 * v2 * v3) - e1 * e1 / v1 - e2 * e2 / v2 - e3 * e3 / v3 AS score
        FROM candidates WHERE weight > 0
    )
    SELECT point_id, features, component::INTEGER AS cluster FROM scored
    QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY score DESC, component) = 1
"""

LABELLED_REPORT_SQL = f"""
    WITH header AS (
        SELECT generate_subscripts(text, 1) AS line_no, unnest(text) AS numbers
        FROM (SELECT {_MODEL_LINES_SQL} AS text FROM mixture_models WHERE model_name = 'current')
    ), lines AS (
        SELECT line_no, numbers, NULL::INTEGER AS cluster, CASE
            WHEN line_no = 1 THEN 'weights' WHEN line_no % 4 = 2 THEN 'mean' ELSE 'cov'
        END AS kind
        FROM header
        UNION ALL
        SELECT (SELECT count(*) FROM header) + row_number() OVER (ORDER BY point_id),
            features, cluster, 'point'
        FROM ({_CURRENT_CLUSTERS_SQL})
    )
    SELECT line_no, kind, numbers[1] AS v0, numbers[2] AS v1, numbers[3] AS v2, cluster FROM lines
"""
