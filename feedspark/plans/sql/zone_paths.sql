-- Error-zone and recon-zone paths: the first '/in/' replaced.
SELECT path,
  CASE WHEN strpos(path, '/in/') > 0 THEN substr(path, 1, strpos(path, '/in/') - 1) || '/error/' || substr(path, strpos(path, '/in/') + 4) ELSE path END AS error_path,
  CASE WHEN strpos(path, '/in/') > 0 THEN substr(path, 1, strpos(path, '/in/') - 1) || '/recon/' || substr(path, strpos(path, '/in/') + 4) ELSE path END AS recon_path
FROM feed_listing
