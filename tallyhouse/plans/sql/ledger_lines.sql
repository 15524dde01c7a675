-- Billing lines with missing-value tokens as null. In app, env, owner and costcenter, white space is null as well.
SELECT *,
    date_trunc('month', usage_date)::DATE AS usage_month,
    coalesce(amount, 0)::DECIMAL(28, 2) AS dollars,
    (dollars * 100)::HUGEINT AS cents,
    CASE WHEN regexp_matches(tag_app, '[^\t-\r\x{85}\pZ]') THEN tag_app END AS app,
    CASE WHEN regexp_matches(tag_env, '[^\t-\r\x{85}\pZ]') THEN tag_env END AS env,
    CASE WHEN regexp_matches(tag_owner, '[^\t-\r\x{85}\pZ]') THEN tag_owner END AS "owner",
    CASE WHEN regexp_matches(tag_costcenter, '[^\t-\r\x{85}\pZ]') THEN tag_costcenter END AS costcenter
FROM (
    SELECT usage_date, amount,
        CASE WHEN COLUMNS(* EXCLUDE (usage_date, amount))
            NOT IN ('', 'NA', 'N/A', 'n/a', 'None', 'NULL', 'null', 'NaN', 'nan')
        THEN COLUMNS(* EXCLUDE (usage_date, amount)) END
    FROM billing
)
