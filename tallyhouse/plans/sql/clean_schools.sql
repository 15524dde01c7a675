-- The least row of each school.
SELECT *
FROM (
    SELECT schoolid, nullif(schoolname, '') AS schoolname, nullif(schoolcity, '') AS schoolcity,
        nullif(schoolstate, '') AS schoolstate, nullif(schoolcountry, '') AS schoolcountry
    FROM schools
    WHERE schoolid <> ''
)
QUALIFY row_number() OVER (PARTITION BY schoolid ORDER BY schoolname, schoolcity, schoolstate, schoolcountry) = 1
