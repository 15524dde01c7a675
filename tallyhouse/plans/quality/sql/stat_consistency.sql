SELECT playerid, yearid, stint, finding, teamid
FROM (
    SELECT *, 'hits_exceed_at_bats' AS finding FROM clean_batting WHERE h > ab
    UNION ALL
    SELECT *, 'extra_bases_exceed_hits' FROM clean_batting WHERE hr::BIGINT + coalesce(h2b, 0) + coalesce(h3b, 0) > h
    UNION ALL
    SELECT *, 'negative_extra_bases' FROM clean_batting WHERE h2b < 0 OR h3b < 0
    UNION ALL
    SELECT *, 'bases_unknown' FROM clean_batting WHERE h2b IS NULL OR h3b IS NULL
)
