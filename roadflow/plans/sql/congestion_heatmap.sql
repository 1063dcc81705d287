SELECT zone,
       avg(congestion) FILTER (hour(window_start) = 0) AS h00,
       avg(congestion) FILTER (hour(window_start) = 1) AS h01,
       avg(congestion) FILTER (hour(window_start) = 2) AS h02,
       avg(congestion) FILTER (hour(window_start) = 3) AS h03,
       avg(congestion) FILTER (hour(window_start) = 4) AS h04,
       avg(congestion) FILTER (hour(window_start) = 5) AS h05,
       avg(congestion) FILTER (hour(window_start) = 6) AS h06,
       avg(congestion) FILTER (hour(window_start) = 7) AS h07,
       avg(congestion) FILTER (hour(window_start) = 8) AS h08,
       avg(congestion) FILTER (hour(window_start) = 9) AS h09,
       avg(congestion) FILTER (hour(window_start) = 10) AS h10,
       avg(congestion) FILTER (hour(window_start) = 11) AS h11,
       avg(congestion) FILTER (hour(window_start) = 12) AS h12,
       avg(congestion) FILTER (hour(window_start) = 13) AS h13,
       avg(congestion) FILTER (hour(window_start) = 14) AS h14,
       avg(congestion) FILTER (hour(window_start) = 15) AS h15,
       avg(congestion) FILTER (hour(window_start) = 16) AS h16,
       avg(congestion) FILTER (hour(window_start) = 17) AS h17,
       avg(congestion) FILTER (hour(window_start) = 18) AS h18,
       avg(congestion) FILTER (hour(window_start) = 19) AS h19,
       avg(congestion) FILTER (hour(window_start) = 20) AS h20,
       avg(congestion) FILTER (hour(window_start) = 21) AS h21,
       avg(congestion) FILTER (hour(window_start) = 22) AS h22,
       avg(congestion) FILTER (hour(window_start) = 23) AS h23
FROM finite_kpis GROUP BY zone
