-- Brute-force statement of the survey core, for checking the Spark plans on
-- DuckDB: every detection is compared with every template star of its camera
-- (no grid), statistics are computed with plain GROUP BY.  Parameters in
-- braces are filled in by skyweave.plans.reference.core_sql.
det AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT d.*, row_number() OVER (PARTITION BY ccd_num, imageid, orig_catid ORDER BY received_at) AS rn_
    FROM detections d) WHERE rn_ = 1
),
bounds AS (
  SELECT ccd_num, greatest(min(x_pix) - 1, 0) AS min_x, greatest(min(y_pix) - 1, 0) AS min_y,
         max(x_pix) + 1 AS max_x, max(y_pix) + 1 AS max_y, count(*) AS n_stars
  FROM ref_stars GROUP BY ccd_num
),
grid AS (
  SELECT *, CASE WHEN max_x - min_x > max_y - min_y THEN {blarge} ELSE {bsmall} END AS nx,
            CASE WHEN max_x - min_x > max_y - min_y THEN {bsmall} ELSE {blarge} END AS ny
  FROM bounds
),
tmpl AS (
  SELECT s.*, CAST(least(floor((s.y_pix - g.min_y) * g.ny / (g.max_y - g.min_y)), g.ny - 1) AS INT) * g.nx
            + CAST(least(floor((s.x_pix - g.min_x) * g.nx / (g.max_x - g.min_x)), g.nx - 1) AS INT) AS block_index
  FROM ref_stars s JOIN grid g USING (ccd_num)
),
blocks AS (
  SELECT t.ccd_num, t.block_index,
         any_value(g.min_x) + (t.block_index % any_value(g.nx)) * ((any_value(g.max_x) - any_value(g.min_x)) / any_value(g.nx)) AS min_x,
         any_value(g.min_y) + (t.block_index // any_value(g.nx)) * ((any_value(g.max_y) - any_value(g.min_y)) / any_value(g.ny)) AS min_y,
         any_value(g.min_x) + (t.block_index % any_value(g.nx) + 1) * ((any_value(g.max_x) - any_value(g.min_x)) / any_value(g.nx)) AS max_x,
         any_value(g.min_y) + (t.block_index // any_value(g.nx) + 1) * ((any_value(g.max_y) - any_value(g.min_y)) / any_value(g.ny)) AS max_y,
         count(*) AS n_stars
  FROM tmpl t JOIN grid g USING (ccd_num) GROUP BY t.ccd_num, t.block_index
),
pairs AS (
  SELECT d.ccd_num, d.imageid, d.orig_catid, s.star_id, s.orig_catid AS s_catid, s.mag AS s_mag,
         s.x_pix AS s_x, s.y_pix AS s_y, s.block_index AS s_block_index,
         (d.x_pix - s.x_pix) * (d.x_pix - s.x_pix) + (d.y_pix - s.y_pix) * (d.y_pix - s.y_pix) AS d2
  FROM det d JOIN tmpl s ON d.ccd_num = s.ccd_num
  WHERE (d.x_pix - s.x_pix) * (d.x_pix - s.x_pix) + (d.y_pix - s.y_pix) * (d.y_pix - s.y_pix) < {radius_sq}
),
best AS (
  SELECT * EXCLUDE (rk_) FROM (
    SELECT p.*, row_number() OVER (PARTITION BY ccd_num, imageid, orig_catid ORDER BY d2, s_catid) AS rk_
    FROM pairs p) WHERE rk_ = 1
),
fbox AS (
  SELECT ccd_num, imageid,
         floor(greatest(min(x_pix) - 1, 0)) AS lo_x, ceil(max(x_pix) + 1) AS hi_x,
         floor(greatest(min(y_pix) - 1, 0)) AS lo_y, ceil(max(y_pix) + 1) AS hi_y
  FROM det GROUP BY ccd_num, imageid
),
matched AS (
  SELECT d.*, b.star_id, b.s_catid, b.s_mag, b.s_x, b.s_y, b.s_block_index, sqrt(b.d2) AS dist,
         CAST(least(greatest(floor((d.y_pix - f.lo_y) * {gy} / (f.hi_y - f.lo_y)), 0), {gy} - 1) * {gx}
            + least(greatest(floor((d.x_pix - f.lo_x) * {gx} / (f.hi_x - f.lo_x)), 0), {gx} - 1) AS INT) AS cell,
         CASE WHEN b.star_id IS NOT NULL AND d.mag IS NOT NULL THEN pow(10, -0.4 * (b.s_mag - d.mag)) END AS ratio
  FROM det d LEFT JOIN best b USING (ccd_num, imageid, orig_catid)
  JOIN fbox f USING (ccd_num, imageid)
),
cellstats AS (
  SELECT ccd_num, imageid, cell, count(*) AS n_matched, avg(ratio) AS mean_ratio,
         stddev_pop(ratio) AS dev_ratio,
         quantile_cont(ratio, 0.5) FILTER (WHERE mag_err < {max_err}) AS median_ratio,
         -2.5 * log10(quantile_cont(ratio, 0.5) FILTER (WHERE mag_err < {max_err})) AS mag_diff
  FROM matched WHERE ratio IS NOT NULL GROUP BY ccd_num, imageid, cell
),
framestats AS (
  SELECT ccd_num, imageid, count(*) AS n_cells, avg(mean_ratio) AS mean_ratio, avg(dev_ratio) AS dev_ratio,
         avg(median_ratio) AS median_ratio, avg(mag_diff) AS mag_diff
  FROM cellstats GROUP BY ccd_num, imageid
),
calibrated AS (
  SELECT m.*, c.median_ratio AS c_median, c.dev_ratio AS c_dev, c.mag_diff AS c_mag_diff,
         f.mag_diff AS f_mag_diff,
         m.mag + coalesce(CASE WHEN m.star_id IS NOT NULL THEN c.mag_diff END, f.mag_diff) AS mag_norm,
         coalesce(m.star_id IS NOT NULL AND m.mag IS NOT NULL AND c.median_ratio IS NOT NULL
                  AND c.dev_ratio IS NOT NULL AND abs(m.ratio - c.median_ratio) > {k} * c.dev_ratio, false) AS is_variable
  FROM matched m
  LEFT JOIN cellstats c USING (ccd_num, imageid, cell)
  LEFT JOIN framestats f USING (ccd_num, imageid)
),
kept AS (
  SELECT c.*, row_number() OVER (PARTITION BY star_id, imageid ORDER BY dist, orig_catid) = 1 AND star_id IS NOT NULL AS is_kept
  FROM calibrated c
),
obs AS (
  SELECT * EXCLUDE (is_kept), s_block_index AS block_index FROM kept WHERE is_kept
),
runs AS (
  SELECT o.*, imageid - row_number() OVER (PARTITION BY star_id ORDER BY imageid) AS grp_
  FROM obs o WHERE is_variable
),
episodes AS (
  SELECT 'ab_' || star_id || '_' || CAST(arg_min(timestamp, imageid) AS VARCHAR) AS episode_id, star_id,
         any_value(ccd_num) AS ccd_num, any_value(block_index) AS block_index,
         any_value(s_x) AS x_pix, any_value(s_y) AS y_pix,
         arg_min(timestamp, imageid) AS t_begin, arg_max(timestamp, imageid) AS t_end,
         min(imageid) AS first_imageid, max(imageid) AS last_imageid, count(*) AS n_points
  FROM runs GROUP BY star_id, grp_
),
labeled AS (
  SELECT o.star_id, o.ccd_num, o.imageid, o.orig_catid, o.timestamp, o.mag, o.block_index, o.is_variable,
         CASE WHEN NOT o.is_variable THEN 'normal' WHEN o.imageid = e.first_imageid THEN 'new' ELSE 'continuing' END AS state,
         e.episode_id
  FROM obs o LEFT JOIN episodes e
    ON o.is_variable AND o.star_id = e.star_id AND o.imageid BETWEEN e.first_imageid AND e.last_imageid
)
