SELECT a.pair_id, a.trade_date, a.arb_usd_mmbtu, count(h.trade_date) AS history_dates,
    IF(history_dates >= 10, avg(h.arb_usd_mmbtu), NULL) AS band_mean,
    IF(history_dates >= 10, stddev_samp(h.arb_usd_mmbtu), NULL) AS band_sd,
    IF(band_sd >= 1e-9, (a.arb_usd_mmbtu - band_mean) / band_sd, NULL) AS z_score
FROM shared_arbs a
LEFT JOIN shared_arbs h ON h.pair_id = a.pair_id AND h.trade_date BETWEEN a.trade_date - 30 AND a.trade_date - 1
GROUP BY a.pair_id, a.trade_date, a.arb_usd_mmbtu
