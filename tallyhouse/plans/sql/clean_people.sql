-- The least row of each player.
SELECT *
FROM (
    SELECT * REPLACE (
        nullif(birthcountry, '') AS birthcountry, nullif(birthstate, '') AS birthstate,
        nullif(birthcity, '') AS birthcity, nullif(deathcountry, '') AS deathcountry,
        nullif(deathstate, '') AS deathstate, nullif(deathcity, '') AS deathcity,
        nullif(namefirst, '') AS namefirst, nullif(namelast, '') AS namelast, nullif(namegiven, '') AS namegiven,
        nullif(bats, '') AS bats, nullif(throws, '') AS throws,
        nullif(scoutid, '') AS scoutid, nullif(registryid, '') AS registryid
    )
    FROM people
    WHERE playerid <> ''
)
QUALIFY row_number() OVER (
    PARTITION BY playerid
    ORDER BY birthyear, birthmonth, birthday, birthcountry, birthstate, birthcity,
        deathyear, deathmonth, deathday, deathcountry, deathstate, deathcity,
        namefirst, namelast, namegiven, weight, height, bats, throws, debut, finalgame, scoutid, registryid
) = 1
