SELECT band_no,
       promised_days_group || chr(10) || '(n=' || replace(format('{:,}', pedidos), ',', '.') || ')' AS grupo_label,
       round_even(taxa_atraso * 100, 0) / 100 AS taxa_atraso
FROM {{late_rate_by_promise_band}}
