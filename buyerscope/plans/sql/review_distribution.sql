-- uses: uncleaned_facts
SELECT review_score, count(*) AS fact_rows, count(*) / sum(count(*)) OVER () AS share
FROM uncleaned_facts WHERE review_score IS NOT NULL GROUP BY review_score
