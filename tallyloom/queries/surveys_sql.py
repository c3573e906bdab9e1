"""DuckDB SQL versions of the health survey queries."""

from tallyloom.queries.statistics_sql import chi_square_ctes, finite_or_null


def _parse_number(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *') THEN {text}::DOUBLE END"


def _harmonise_query(interview_table: str) -> str:
    return f"""
        SELECT * EXCLUDE (race, origin, age) REPLACE ({_parse_number("sex")} AS sex),
            CASE WHEN origin <> 12 AND race IN (1, 2, 3, 6, 7, 12, 16, 17) THEN 5
                WHEN origin = 12 AND race IN (1, 2) THEN race
                WHEN origin = 12 AND race IN (6, 7, 12) THEN 3
                WHEN origin = 12 AND race = 3 THEN 4
                ELSE 6 END AS imprace,
            CASE WHEN age BETWEEN 18 AND 99 THEN least(greatest(floor(age / 5) - 3, 1), 13) ELSE 14 END AS ageg5yr,
            coalesce(trunc({_parse_number("dibev1")}) = 1, false) AS diabetic
        FROM (
            SELECT *, trunc({_parse_number("mracbpi2")}) AS race, trunc({_parse_number("hispan_i")}) AS origin,
                trunc({_parse_number("age_p")}) AS age
            FROM {interview_table})
    """


_CODED = _harmonise_query("interview_survey")
_DIMENSIONS = "unnest(['sex', 'ageg5yr', 'imprace']) AS dimension, unnest([sex, ageg5yr, imprace]) AS code"
_FIGURES = """
    sum(partners)::BIGINT AS n_pairs, sum(if(diabetic, partners, 0))::BIGINT AS n_positive,
    100 * n_positive / n_pairs AS prevalence
"""


def _matched_interviews_query(interview_table: str, phone_table: str) -> str:
    return f"""
        SELECT * FROM ({_harmonise_query(interview_table)})
        JOIN (SELECT sex, ageg5yr, imprace, count(*) AS partners FROM {phone_table} GROUP BY ALL)
        USING (sex, ageg5yr, imprace)
    """


def _prevalence_query(interview_table: str, phone_table: str) -> str:
    pairs_query = f"SELECT *, {_DIMENSIONS} FROM ({_matched_interviews_query(interview_table, phone_table)})"
    return f"SELECT dimension, code, {_FIGURES} FROM ({pairs_query}) GROUP BY dimension, code"


SURVEY_HARMONISE = f"SELECT record_id, sex, dibev1, imprace, ageg5yr FROM ({_CODED})"

SURVEY_PREVALENCE = _prevalence_query("interview_survey", "phone_survey")

SURVEY_PREVALENCE_CUBE = f"""
    SELECT sex, ageg5yr, imprace, {_FIGURES} FROM ({_matched_interviews_query("interview_survey", "phone_survey")})
    GROUP BY CUBE (sex, ageg5yr, imprace) HAVING count(*) > 0
"""

SURVEY_WEIGHTED_PREVALENCE = f"""
    WITH rates AS (SELECT sex, ageg5yr, imprace, avg(diabetic::INT) AS rate FROM ({_CODED}) GROUP BY ALL),
    weighted AS (
        SELECT llcpwt, rate, {_DIMENSIONS} FROM phone_survey JOIN rates USING (sex, ageg5yr, imprace)
        WHERE isfinite(llcpwt) AND llcpwt > 0)
    SELECT dimension, code, count(*) AS n_phone, sum(llcpwt) AS population,
        100 * sum(llcpwt * rate) / population AS prevalence
    FROM weighted GROUP BY dimension, code
"""

SURVEY_CELL_COVERAGE = f"""
    WITH records AS (
        SELECT sex, ageg5yr, imprace, true AS interview FROM ({_CODED})
        UNION ALL SELECT {finite_or_null("sex")}, {finite_or_null("ageg5yr")}, {finite_or_null("imprace")}, false FROM phone_survey)
    SELECT sex, ageg5yr, imprace, count(*) FILTER (interview) AS n_interview,
        count(*) FILTER (NOT interview) AS n_phone,
        if(sex + ageg5yr + imprace IS NULL, 0, n_interview * n_phone) AS n_pairs
    FROM records GROUP BY sex, ageg5yr, imprace
"""

SURVEY_OUTCOME_CHI_SQUARE = f"""
    WITH answers AS (
        SELECT dimension AS k, code AS a, diabetic AS b FROM (SELECT diabetic, {_DIMENSIONS} FROM ({_CODED}))
        WHERE code IS NOT NULL),
    {chi_square_ctes("answers")}
    SELECT k AS dimension, n, chi2, dof, p FROM tests
"""

SURVEY_CODE_AUDIT = f"""
    WITH fields AS (
        SELECT record_id, unnest(['sex', 'mracbpi2', 'hispan_i', 'age_p', 'dibev1']) AS field_name,
            unnest([sex, mracbpi2, hispan_i, age_p, dibev1]) AS raw
        FROM interview_survey),
    judged AS (
        SELECT *, {_parse_number("raw")} AS x, CASE field_name
            WHEN 'sex' THEN x IN (1, 2)
            WHEN 'mracbpi2' THEN trunc(x) IN (1, 2, 3, 6, 7, 12, 16, 17)
            WHEN 'hispan_i' THEN trunc(x) BETWEEN 0 AND 12
            WHEN 'age_p' THEN trunc(x) BETWEEN 18 AND 99
            ELSE trunc(x) IN (1, 2, 3, 7, 9) END AS known
        FROM fields)
    SELECT field_name,
        CASE WHEN coalesce(trim(raw, ' '), '') = '' THEN 'missing' WHEN x IS NULL THEN 'not_numeric'
            WHEN known THEN 'ok' ELSE 'unknown_code' END AS status,
        count(*) AS n, min(record_id) AS first_record_id
    FROM judged GROUP BY 1, 2
"""

SURVEY_JOIN_EXPORT = f"""
    SELECT i.record_id AS interview_id, p.record_id AS phone_id, extract_id, llcpwt, sex, dibev1, imprace, ageg5yr
    FROM ({_CODED}) i JOIN phone_survey p USING (extract_id, sex, ageg5yr, imprace)
"""

SURVEY_FILE_AUDIT = """
    SELECT file_name, file_format, coalesce(file_format IN ('csv', 'json'), false) AS accepted,
        count(DISTINCT line_no) AS n_lines, count(*) - n_lines AS n_repeats,
        count(DISTINCT line_no) FILTER (
            trim(line_text, ' ') <> '' AND (file_format = 'json' OR file_format = 'csv' AND line_no <> 1)) AS n_records
    FROM (SELECT * REPLACE (lower(file_format) AS file_format) FROM survey_lines) GROUP BY file_name, file_format
"""

SURVEY_CSV_INGEST = """
    WITH RECURSIVE lines AS (
        SELECT DISTINCT file_name, line_no, line_text FROM survey_lines WHERE lower(file_format) = 'csv'),
    eaten AS (
        SELECT *, line_text || ',' AS rest, []::VARCHAR[] AS raw FROM lines
        UNION ALL
        SELECT file_name, line_no, line_text, rest[len(field) + 2:], list_append(raw, field)
        FROM (SELECT *, regexp_extract(rest, '^("([^"]|"")*"|[^,]*),', 1) AS field FROM eaten WHERE rest <> '')),
    split AS (
        SELECT *, list_transform(raw, lambda f: nullif(
            if(regexp_full_match(f, '"([^"]|"")*"'), replace(f[2:-2], '""', '"'), f), '')) AS fields
        FROM eaten WHERE rest = ''),
    headers AS (SELECT file_name, list_transform(fields, lambda f: lower(f)) AS names FROM split WHERE line_no = 1)
    SELECT file_name, line_no, fields[list_position(names, 'sex')] AS sex,
        fields[list_position(names, 'mracbpi2')] AS mracbpi2, fields[list_position(names, 'hispan_i')] AS hispan_i,
        fields[list_position(names, 'age_p')] AS age_p, fields[list_position(names, 'dibev1')] AS dibev1,
        coalesce(len(fields) = len(names), false) AS well_formed
    FROM split LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND trim(line_text, ' ') <> ''
"""


def _parse_json_number(key: str) -> str:
    is_number = f"json_type(body, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN (body ->> '$.{key}')::DOUBLE END"


SURVEY_JSON_INGEST = f"""
    WITH lines AS (
        SELECT DISTINCT file_name, line_no, regexp_replace(trim(line_text, ' '), ',$', '') AS text
        FROM survey_lines WHERE lower(file_format) = 'json' AND trim(line_text, ' ') <> ''),
    objects AS (SELECT *, CASE WHEN json_valid(text) AND text LIKE '{{%' THEN text END AS body FROM lines)
    SELECT file_name, line_no, {_parse_json_number("SEX")} AS sex, {_parse_json_number("_LLCPWT")} AS llcpwt,
        {_parse_json_number("_AGEG5YR")} AS ageg5yr, {_parse_json_number("_IMPRACE")} AS imprace, body IS NOT NULL AS well_formed
    FROM objects
"""

SURVEY_DELIVERY_PREVALENCE = _prevalence_query(
    f"({SURVEY_CSV_INGEST})", f"({SURVEY_JSON_INGEST})"
)
