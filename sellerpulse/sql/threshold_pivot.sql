-- Reference statement for the job of the same name (DuckDB).
WITH threshold_pivot AS (
  SELECT client_name, countryname, month, CAST(sum(CASE WHEN kpi_name = 'ACOS' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_ACOS, CAST(sum(CASE WHEN kpi_name = 'ACOS' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_ACOS, CAST(sum(CASE WHEN kpi_name = 'AdSpend' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdSpend, CAST(sum(CASE WHEN kpi_name = 'AdSpend' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdSpend, CAST(sum(CASE WHEN kpi_name = 'AOV' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AOV, CAST(sum(CASE WHEN kpi_name = 'AOV' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AOV, CAST(sum(CASE WHEN kpi_name = 'AvgOfferCount' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AvgOfferCount, CAST(sum(CASE WHEN kpi_name = 'AvgOfferCount' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AvgOfferCount, CAST(sum(CASE WHEN kpi_name = 'AdCR' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdCR, CAST(sum(CASE WHEN kpi_name = 'AdCR' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdCR, CAST(sum(CASE WHEN kpi_name = 'AdCTR' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdCTR, CAST(sum(CASE WHEN kpi_name = 'AdCTR' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdCTR, CAST(sum(CASE WHEN kpi_name = 'AdImpressions' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdImpressions, CAST(sum(CASE WHEN kpi_name = 'AdImpressions' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdImpressions, CAST(sum(CASE WHEN kpi_name = 'Orders' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_Orders, CAST(sum(CASE WHEN kpi_name = 'Orders' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_Orders, CAST(sum(CASE WHEN kpi_name = 'UnitPrice' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_UnitPrice, CAST(sum(CASE WHEN kpi_name = 'UnitPrice' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_UnitPrice, CAST(sum(CASE WHEN kpi_name = 'ReturnRate' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_ReturnRate, CAST(sum(CASE WHEN kpi_name = 'ReturnRate' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_ReturnRate, CAST(sum(CASE WHEN kpi_name = 'ReturnedUnits' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_ReturnedUnits, CAST(sum(CASE WHEN kpi_name = 'ReturnedUnits' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_ReturnedUnits, CAST(sum(CASE WHEN kpi_name = 'BuyBoxPercent' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_BuyBoxPercent, CAST(sum(CASE WHEN kpi_name = 'BuyBoxPercent' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_BuyBoxPercent, CAST(sum(CASE WHEN kpi_name = 'AdSales' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_AdSales, CAST(sum(CASE WHEN kpi_name = 'AdSales' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_AdSales, CAST(sum(CASE WHEN kpi_name = 'TotalSales' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_TotalSales, CAST(sum(CASE WHEN kpi_name = 'TotalSales' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_TotalSales, CAST(sum(CASE WHEN kpi_name = 'TACOS' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_TACOS, CAST(sum(CASE WHEN kpi_name = 'TACOS' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_TACOS, CAST(sum(CASE WHEN kpi_name = 'Clicks' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_Clicks, CAST(sum(CASE WHEN kpi_name = 'Clicks' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_Clicks, CAST(sum(CASE WHEN kpi_name = 'Units' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_Units, CAST(sum(CASE WHEN kpi_name = 'Units' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_Units, CAST(sum(CASE WHEN kpi_name = 'UnitsPerOrder' THEN threshold_value END) AS DECIMAL(28,4)) AS thv_UnitsPerOrder, CAST(sum(CASE WHEN kpi_name = 'UnitsPerOrder' THEN threshold_percent END) AS DECIMAL(28,4)) AS thp_UnitsPerOrder FROM kpi_thresholds GROUP BY ALL
)
SELECT * FROM threshold_pivot
