-- The watch list's daily returns, one column per ticker.
-- uses: daily_returns(current_bars = current_watch_list_bars) AS watch_list_returns
SELECT date,
       max(return_1) FILTER (ticker = 'QZXA') AS return_1__qzxa,
       max(return_1) FILTER (ticker = 'QZXB') AS return_1__qzxb,
       max(return_1) FILTER (ticker = 'QZXC') AS return_1__qzxc,
       max(return_1) FILTER (ticker = 'QZXD') AS return_1__qzxd,
       max(return_1) FILTER (ticker = 'QZXE') AS return_1__qzxe,
       max(return_1) FILTER (ticker = 'QZXF') AS return_1__qzxf,
       max(return_1) FILTER (ticker = 'QZXG') AS return_1__qzxg,
       max(return_1) FILTER (ticker = 'QZXH') AS return_1__qzxh,
       max(return_1) FILTER (ticker = 'QZXJ') AS return_1__qzxj,
       max(return_1) FILTER (ticker = 'QZXK') AS return_1__qzxk,
       max(return_1) FILTER (ticker = 'QZXL') AS return_1__qzxl,
       max(return_1) FILTER (ticker = 'QZXM') AS return_1__qzxm
FROM watch_list_returns
GROUP BY date
