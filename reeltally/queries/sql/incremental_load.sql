WITH RECURSIVE {{tables}},
load_rows AS (FROM waiting_rows SEMI JOIN (FROM manifest_lines WHERE flag = 'OK') USING (file_seq, run_date)),
{{load}}
SELECT * EXCLUDE (reel_name, closed_channels) FROM described_stats
