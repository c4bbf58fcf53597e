WITH {{star}}, {{monthly}}, {{growth}}
SELECT year, month, month_name, revenue, prev AS prev_month_revenue, change AS mom_change, pct AS mom_growth_pct
FROM growth2
