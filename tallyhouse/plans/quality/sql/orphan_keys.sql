WITH used (dataset, column_name, id) AS (
    SELECT 'Batting', 'playerid', playerid FROM clean_batting
    UNION ALL SELECT 'Salaries', 'playerid', playerid FROM clean_salaries
    UNION ALL SELECT 'CollegePlaying', 'playerid', playerid FROM clean_college_playing
    UNION ALL SELECT 'CollegePlaying', 'schoolid', schoolid FROM clean_college_playing
),
known (column_name, id) AS (
    SELECT 'playerid', playerid FROM clean_people UNION ALL SELECT 'schoolid', schoolid FROM clean_schools
),
orphans AS (
    SELECT dataset, column_name, id AS missing_id, count(*) AS orphan_rows
    FROM used ANTI JOIN known USING (column_name, id)
    GROUP BY ALL
)
SELECT orphans.*, min(known.id) AS suggested_id
FROM orphans
LEFT JOIN known ON known.column_name = orphans.column_name
    AND translate(trim(id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = translate(trim(missing_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY ALL
