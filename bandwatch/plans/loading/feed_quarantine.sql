SELECT seq, batch_id, run_date, symbol, reasons FROM {{feed_records}} WHERE reasons <> ''
