-- Amounts are scaled in whole cents, where quotient and remainder are exact.
WITH kept AS (
    SELECT fiscal_year, fiscal_period, side, (amount::DECIMAL(28, 2) * 100)::HUGEINT AS original
    FROM journal
    WHERE scenario_id = 'Ist' AND amount > 0 AND side IN ('H', 'S')
      AND fiscal_year IS NOT NULL AND fiscal_period BETWEEN 1 AND 12
), floored AS (
    SELECT *, sum(if(side = 'S', original, 0)) OVER period * 10000 AS n,
           sum(original) FILTER (side = 'H') OVER period * 9800 AS d,
           if(side = 'H' AND n > d,
              (2 * original * n + d) // (2 * d) - (2 * original * n % (4 * d) = d)::INT,
              original) AS raised
    FROM kept WINDOW period AS (PARTITION BY fiscal_year, fiscal_period)
), targeted AS (
    SELECT *, if(fiscal_year = 2024, [320, 200, 675][fiscal_period], NULL) AS target,
           sum(raised) FILTER (side = 'H') OVER period * (10000 - target) AS e,
           if(side = 'H' AND target IS NOT NULL,
              (2 * raised * n + e) // (2 * e) - (2 * raised * n % (4 * e) = e)::INT,
              raised) AS cents
    FROM floored WINDOW period AS (PARTITION BY fiscal_year, fiscal_period)
), periods AS (
    SELECT fiscal_year, fiscal_period, target, min(cents) AS smallest,
           (sum(original) FILTER (side = 'H') * 0.01)::DECIMAL(28, 2) AS credits_before,
           (sum(cents) FILTER (side = 'H') * 0.01)::DECIMAL(28, 2) AS credits_after,
           (sum(cents) FILTER (side = 'S') * 0.01)::DECIMAL(28, 2) AS debits,
           (credits_after - debits) / nullif(credits_after, 0) AS margin_after
    FROM targeted GROUP BY fiscal_year, fiscal_period, target
)
SELECT * EXCLUDE (target, smallest),
       (SELECT min(smallest) > 0 AND count(*) FILTER (margin_after < 0.01999) = 0
               AND count(*) FILTER (abs(margin_after - target / 10000) <= 0.00001) = 3
        FROM periods) AS exported
FROM periods
