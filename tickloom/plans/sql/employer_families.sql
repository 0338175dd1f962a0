WITH RECURSIVE seen AS (
    SELECT DISTINCT trim(regexp_replace(lower(employer_name), '[.,]', '', 'g'), ' ') AS employer,
           CASE WHEN trim(worksite_address, ' ') <> '' AND worksite_postal_code <> ''
                THEN (lower(trim(worksite_address, ' ')), worksite_postal_code[:5]) END AS site
    FROM visa_applications
    WHERE employer <> ''
), reached AS (
    SELECT employer, employer AS relative FROM seen
    UNION
    SELECT reached.employer, neighbour.employer
    FROM reached
    JOIN seen ON seen.employer = reached.relative
    JOIN seen neighbour ON neighbour.site = seen.site
)
SELECT employer, min(relative) AS family, count(DISTINCT relative) AS family_size,
       (SELECT count(site) FROM seen WHERE seen.employer = reached.employer) AS sites
FROM reached
GROUP BY employer
