"""SQL fragments shared by the reference SQL of several jobs (DuckDB)."""

# Tokens of ``value`` split on U+0020 with Java String.split edge rules.
TOKENS = """CASE WHEN value IS NULL THEN []::VARCHAR[]
     WHEN value = '' THEN ['']
     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(value, ' '), ' ') END"""

# Valid dictionary updates: 'code TAB name' with trailing empty fields dropped.
UPDATES = r"""(SELECT seq, upd_ms, f[1] AS code, f[2] AS name
   FROM (SELECT seq, upd_ms, string_split(regexp_replace(value, '\t+$', ''), chr(9)) AS f
         FROM dict_updates)
   WHERE len(f) >= 2)"""

# Valid score lines 'name value' with the group (first character of name).
SCORES = r"""(SELECT seq, f[1] AS name, CAST(f[2] AS INTEGER) AS value, substr(f[1], 1, 1) AS grp
   FROM (SELECT seq, string_split(value, ' ') AS f FROM score_lines WHERE value IS NOT NULL)
   WHERE len(f) >= 2 AND f[1] <> '' AND regexp_full_match(f[2], '[+-]?[0-9]+')
     AND TRY_CAST(f[2] AS BIGINT) BETWEEN -2147483648 AND 2147483647)"""
