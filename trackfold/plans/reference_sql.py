"""Reference SQL, in DuckDB's dialect, for the jobs whose result is exactly defined.

Each statement reads the raw fleet tables as views named after them (``poses``,
``behaviors``, ``bag_messages``, ``run_files``, ``scenario_configs``,
``floor_plans``, ``map_aliases``) and states what the Spark job of the same name
returns.  The statements share one chain of common table expressions, written in a
different form from the Spark plans (an ``ASOF`` join for alignment, islands of
slow samples for the stuck detector), so that the two can check each other.

The fleet root is the documented default ``/data/nav_runs``.
"""

from __future__ import annotations

ROOT = "/data/nav_runs"

# Shared definitions, in dependency order.  ``{root}`` is the fleet root.
_CTES = {
    "rf": r"""
        SELECT path, size_bytes,
               regexp_extract(path, '^{root}/([^/]+)/([0-9]+)/([^/]+)$', 1) AS scenario,
               regexp_extract(path, '^{root}/([^/]+)/([0-9]+)/([^/]+)$', 2) AS run_dir,
               regexp_extract(path, '^{root}/([^/]+)/([0-9]+)/([^/]+)$', 3) AS fname
        FROM run_files
        WHERE regexp_matches(path, '^{root}/[^/]+/[0-9]+/[^/]+$')""",
    "runs": """
        SELECT scenario, CAST(run_dir AS INTEGER) AS run_id, run_dir, count(*) AS n_files,
               bool_or(fname = 'poses.csv' AND size_bytes > 0) AS has_poses,
               bool_or(fname = 'behaviors.csv') AS has_behaviors,
               bool_or(fname = 'rosbag2.csv') AS has_bag,
               bool_or(fname = 'scenario.config') AS has_config
        FROM rf GROUP BY scenario, run_dir""",
    "pose_keyed": r"""
        SELECT regexp_extract(path, '^{root}/([^/]+)/([0-9]+)/poses\.csv$', 1) AS scenario,
               CAST(regexp_extract(path, '^{root}/([^/]+)/([0-9]+)/poses\.csv$', 2) AS INTEGER) AS run_id,
               *
        FROM poses WHERE regexp_matches(path, '^{root}/[^/]+/[0-9]+/poses\.csv$')""",
    "pose_lines": """
        SELECT DISTINCT ON (scenario, run_id, line) *,
               coalesce(isfinite(timestamp) AND isfinite(position_x) AND isfinite(position_y)
                        AND isfinite(orientation_yaw), false) AS finite
        FROM pose_keyed
        WHERE (scenario, run_id) IN (SELECT (scenario, run_id) FROM runs)""",
    "read_poses": """
        SELECT scenario, run_id, line AS seq, frame, timestamp AS t, position_x AS x,
               position_y AS y, orientation_yaw AS yaw
        FROM pose_lines WHERE finite""",
    "frames": """
        SELECT scenario, run_id,
               CASE frame WHEN 'nav2_turtlebot4_base_link_gt' THEN 'gt' ELSE 'est' END AS role,
               t, seq, x, y, yaw
        FROM read_poses
        WHERE frame IN ('nav2_turtlebot4_base_link_gt', 'base_link')
        QUALIFY row_number() OVER (PARTITION BY scenario, run_id, frame, t ORDER BY seq) = 1""",
    "gt": "SELECT * FROM frames WHERE role = 'gt'",
    "est": "SELECT * FROM frames WHERE role = 'est'",
    "bracket": """
        SELECT e.scenario, e.run_id, e.t, e.x AS est_x, e.y AS est_y, e.yaw AS est_yaw,
               p.t AS t0, p.x AS x0, p.y AS y0, p.yaw AS yaw0
        FROM est e ASOF JOIN gt p
          ON e.scenario = p.scenario AND e.run_id = p.run_id AND e.t >= p.t""",
    "bracket2": """
        SELECT b.*, n.t AS t1, n.x AS x1, n.y AS y1, n.yaw AS yaw1
        FROM bracket b ASOF JOIN gt n
          ON b.scenario = n.scenario AND b.run_id = n.run_id AND b.t <= n.t""",
    "interp": """
        SELECT scenario, run_id, t, est_x, est_y, est_yaw,
               CASE WHEN t = t0 THEN x0 ELSE x0 + (x1 - x0) * (t - t0) / (t1 - t0) END AS gx,
               CASE WHEN t = t0 THEN y0 ELSE y0 + (y1 - y0) * (t - t0) / (t1 - t0) END AS gy,
               CASE WHEN t = t0 THEN yaw0 ELSE yaw0 + (yaw1 - yaw0) * (t - t0) / (t1 - t0) END AS gyaw
        FROM bracket2""",
    "aligned": """
        SELECT i.scenario, i.run_id, i.t, i.est_x, i.est_y, atan2(sin(i.est_yaw), cos(i.est_yaw)) AS est_yaw,
               i.gx AS gt_x, i.gy AS gt_y, atan2(sin(i.gyaw), cos(i.gyaw)) AS gt_yaw
        FROM interp i
        WHERE (SELECT count(*) FROM gt g WHERE g.scenario = i.scenario AND g.run_id = i.run_id) >= 2
          AND (SELECT count(*) FROM interp j WHERE j.scenario = i.scenario AND j.run_id = i.run_id) >= 2""",
    "speeds": """
        SELECT *, sqrt(power(est_x - lag(est_x) OVER w, 2) + power(est_y - lag(est_y) OVER w, 2))
                  / CASE WHEN t - lag(t) OVER w = 0 THEN 1e-6 ELSE t - lag(t) OVER w END AS sp,
               row_number() OVER w AS rn, count(*) OVER (PARTITION BY scenario, run_id) AS n
        FROM aligned WINDOW w AS (PARTITION BY scenario, run_id ORDER BY t)""",
    "speeds2": """
        SELECT s.*, CASE WHEN rn = 1 THEN (SELECT q.sp FROM speeds q WHERE q.scenario = s.scenario
                                           AND q.run_id = s.run_id AND q.rn = 2) ELSE sp END AS speed
        FROM speeds s""",
    "moving": """
        SELECT scenario, run_id, min(t) FILTER (WHERE speed > 0.01) AS t_first,
               max(t) FILTER (WHERE speed > 0.01) AS t_last, max(n) AS n
        FROM speeds2 GROUP BY scenario, run_id""",
    "trimmed": """
        SELECT a.* FROM aligned a JOIN moving m USING (scenario, run_id)
        WHERE m.n < 3 OR m.t_first IS NULL OR (a.t >= m.t_first AND a.t <= m.t_last)""",
    "validity": """
        SELECT r.scenario, r.run_id,
               CASE WHEN NOT r.has_poses THEN 'Missing poses.csv'
                    WHEN coalesce(l.n, 0) = 0 THEN 'Empty poses.csv'
                    WHEN coalesce(a.n, 0) < 10 THEN 'Sync failed'
                    WHEN coalesce(tr.n, 0) < 5 THEN 'Too few points after filtering' END AS reason,
               coalesce(a.n, 0) AS n_aligned, coalesce(tr.n, 0) AS n_trimmed
        FROM runs r
        LEFT JOIN (SELECT scenario, run_id, count(*) n FROM pose_lines GROUP BY ALL) l USING (scenario, run_id)
        LEFT JOIN (SELECT scenario, run_id, count(*) n FROM aligned GROUP BY ALL) a USING (scenario, run_id)
        LEFT JOIN (SELECT scenario, run_id, count(*) n FROM trimmed GROUP BY ALL) tr USING (scenario, run_id)""",
    "valid": "SELECT scenario, run_id FROM validity WHERE reason IS NULL",
    "tv": "SELECT * FROM trimmed WHERE (scenario, run_id) IN (SELECT (scenario, run_id) FROM valid)",
    "samples0": """
        SELECT *, sqrt(power(est_x - gt_x, 2) + power(est_y - gt_y, 2)) AS pos_error,
               abs(atan2(sin(est_yaw - gt_yaw), cos(est_yaw - gt_yaw))) AS yaw_error,
               CASE WHEN t - lag(t) OVER w = 0 THEN 1e-6 ELSE t - lag(t) OVER w END AS dt,
               sqrt(power(est_x - lag(est_x) OVER w, 2) + power(est_y - lag(est_y) OVER w, 2)) AS est_step,
               sqrt(power(gt_x - lag(gt_x) OVER w, 2) + power(gt_y - lag(gt_y) OVER w, 2)) AS gt_step,
               row_number() OVER w AS rn
        FROM tv WINDOW w AS (PARTITION BY scenario, run_id ORDER BY t)""",
    "samples1": """
        SELECT *, est_step / dt AS linear_vel_raw,
               abs(atan2(sin(est_yaw - lag(est_yaw) OVER w), cos(est_yaw - lag(est_yaw) OVER w))) / dt
                   AS angular_vel_raw
        FROM samples0 WINDOW w AS (PARTITION BY scenario, run_id ORDER BY t)""",
    "samples": """
        SELECT *, CASE WHEN rn = 1 THEN lead(linear_vel_raw) OVER w ELSE linear_vel_raw END AS linear_vel,
               CASE WHEN rn = 1 THEN lead(angular_vel_raw) OVER w ELSE angular_vel_raw END AS angular_vel,
               abs(angular_vel_raw - lag(angular_vel_raw) OVER w) / lag(dt) OVER w AS smooth_term
        FROM samples1 WINDOW w AS (PARTITION BY scenario, run_id ORDER BY t)""",
    "bag_keyed": r"""
        SELECT DISTINCT ON (scenario, run_id, line) * FROM (
          SELECT regexp_extract(path, '^{root}/([^/]+)/([0-9]+)/rosbag2\.csv$', 1) AS scenario,
                 CAST(regexp_extract(path, '^{root}/([^/]+)/([0-9]+)/rosbag2\.csv$', 2) AS INTEGER) AS run_id, *
          FROM bag_messages
          WHERE topic = '/amcl_pose' AND regexp_matches(path, '^{root}/[^/]+/[0-9]+/rosbag2\.csv$'))""",
    "localizer": """
        SELECT scenario, run_id, line AS seq, timestamp AS t_ns, timestamp / 1e9 AS t,
               pose_pose_position_x AS x, pose_pose_position_y AS y,
               coalesce(pose_pose_position_z, 0.0) AS z, pose_pose_orientation_w AS qw,
               pose_pose_orientation_x AS qx, pose_pose_orientation_y AS qy,
               pose_pose_orientation_z AS qz, pose_covariance AS cov_text
        FROM bag_keyed""",
    "cov_tokens": r"""
        SELECT scenario, run_id, seq, cov_text,
               list_filter(regexp_split_to_array(regexp_replace(cov_text, '[\[\]]', '', 'g'), '[,\s]+'),
                           lambda s: s <> '') AS toks
        FROM localizer""",
    "cov_nums": """
        SELECT *, list_transform(toks, lambda s: TRY_CAST(s AS DOUBLE)) AS nums FROM cov_tokens""",
    "covariances": """
        SELECT scenario, run_id, seq,
               CASE WHEN ok THEN nums ELSE [CASE WHEN i % 7 = 0 THEN 0.01 ELSE 0.0 END
                                            FOR i IN range(36)] END AS cov,
               ok AS cov_valid
        FROM (SELECT *, coalesce(cov_text IS NOT NULL AND len(toks) = 36
                                 AND len(list_filter(nums, lambda v: v IS NULL)) = 0
                                 AND len(list_filter([nums[1], nums[8], nums[15], nums[22], nums[29], nums[36]],
                                                     lambda v: isfinite(v) AND v >= 0)) = 6, false) AS ok
              FROM cov_nums)""",
    "uncertainty": """
        SELECT r.scenario, r.run_id, coalesce(u.m, 0.0) AS mean_amcl_uncertainty, coalesce(u.n, 0) AS n_used
        FROM runs r LEFT JOIN (
          SELECT scenario, run_id, avg(u) AS m, count(u) AS n FROM (
            SELECT scenario, run_id, sqrt(cov[1] + cov[8]) AS u, cov[1] AS a, cov[8] AS b FROM covariances)
          WHERE isfinite(a) AND a >= 0 AND isfinite(b) AND b >= 0 AND isfinite(u) AND u < 100
          GROUP BY ALL) u USING (scenario, run_id)""",
    "metrics": """
        SELECT m.scenario, m.run_id, m.mean_pos_error, m.rmse_pos, m.mean_yaw_error,
               m.executed_path_length,
               CASE WHEN m.executed_path_length = 0 THEN 0.0 ELSE m.gt_length / m.executed_path_length END
                   AS path_efficiency,
               m.mean_linear_velocity, m.mean_angular_velocity, m.trajectory_smoothness, m.duration,
               u.mean_amcl_uncertainty
        FROM (SELECT scenario, run_id, avg(pos_error) AS mean_pos_error,
                     sqrt(avg(pos_error * pos_error)) AS rmse_pos, avg(yaw_error) AS mean_yaw_error,
                     coalesce(sum(est_step), 0.0) AS executed_path_length,
                     coalesce(sum(gt_step), 0.0) AS gt_length,
                     avg(linear_vel_raw) AS mean_linear_velocity, avg(angular_vel_raw) AS mean_angular_velocity,
                     coalesce(avg(smooth_term), 0.0) AS trajectory_smoothness, max(t) - min(t) AS duration
              FROM samples GROUP BY scenario, run_id) m
        LEFT JOIN uncertainty u USING (scenario, run_id)""",
    "baseline": """
        SELECT avg(pos_error) AS mean_pos_error, stddev_pop(pos_error) AS std_pos_error,
               count(pos_error) AS n_samples FROM samples""",
    "bk": r"""
        SELECT DISTINCT ON (scenario, run_id, line) * FROM (
          SELECT regexp_extract(path, '^{root}/([^/]+)/([0-9]+)/behaviors\.csv$', 1) AS scenario,
                 CAST(regexp_extract(path, '^{root}/([^/]+)/([0-9]+)/behaviors\.csv$', 2) AS INTEGER) AS run_id, *
          FROM behaviors WHERE regexp_matches(path, '^{root}/[^/]+/[0-9]+/behaviors\.csv$'))""",
    "outcomes": """
        SELECT r.scenario, r.run_id,
               CASE WHEN b.n IS NULL THEN 'no_data' WHEN b.last_seq IS NULL THEN 'no_navigation'
                    WHEN s.status_name = 'SUCCESS' THEN 'success'
                    WHEN s.status_name = 'FAILURE' THEN 'failure' ELSE 'incomplete' END AS outcome
        FROM runs r
        LEFT JOIN (SELECT scenario, run_id, count(*) AS n,
                          max(line) FILTER (WHERE contains(behavior_name, 'nav_through_poses')) AS last_seq
                   FROM bk GROUP BY ALL) b USING (scenario, run_id)
        LEFT JOIN bk s ON s.scenario = r.scenario AND s.run_id = r.run_id AND s.line = b.last_seq""",
    "spike": """
        SELECT v.scenario, v.run_id, coalesce(x.hit, false) AS position_error_spike
        FROM valid v LEFT JOIN (
          SELECT scenario, run_id, bool_or(streak >= 3) AS hit FROM (
            SELECT scenario, run_id,
                   sum(CASE WHEN pos_error > (SELECT mean_pos_error + 3 * std_pos_error FROM baseline)
                            THEN 1 ELSE 0 END)
                       OVER (PARTITION BY scenario, run_id ORDER BY t ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
                       AS streak
            FROM samples) GROUP BY ALL) x USING (scenario, run_id)""",
    "slow": """
        SELECT scenario, run_id, t, coalesce(linear_vel < 0.01, false) AS slow,
               row_number() OVER (PARTITION BY scenario, run_id ORDER BY t) AS rn,
               row_number() OVER (PARTITION BY scenario, run_id, coalesce(linear_vel < 0.01, false) ORDER BY t)
                   AS rs
        FROM samples""",
    "episodes": """
        SELECT scenario, run_id, min(t) AS t_start, max(rn) AS last_rn
        FROM slow WHERE slow GROUP BY scenario, run_id, rn - rs""",
    "stuck": """
        SELECT v.scenario, v.run_id, coalesce(x.hit, false) AS stuck
        FROM valid v LEFT JOIN (
          SELECT e.scenario, e.run_id, bool_or(s.t - e.t_start > 5) AS hit
          FROM episodes e JOIN slow s
            ON s.scenario = e.scenario AND s.run_id = e.run_id AND s.rn = e.last_rn + 1
          GROUP BY ALL) x USING (scenario, run_id)""",
    "labels": """
        SELECT v.scenario, v.run_id,
               coalesce(o.outcome = 'failure', false) AS goal_failure,
               coalesce(o.outcome IN ('no_data', 'no_navigation'), false) AS no_initiation,
               sp.position_error_spike, st.stuck,
               coalesce(m.mean_amcl_uncertainty > 0.5 AND NOT isnan(m.mean_amcl_uncertainty), false)
                   AS high_amcl_uncertainty,
               coalesce(m.mean_yaw_error > 0.5 AND NOT isnan(m.mean_yaw_error), false) AS high_yaw_error,
               coalesce(m.path_efficiency < 0.6 AND NOT isnan(m.path_efficiency), false) AS path_inefficiency,
               coalesce(m.trajectory_smoothness > 2.0 AND NOT isnan(m.trajectory_smoothness), false)
                   AS oscillation
        FROM valid v
        LEFT JOIN outcomes o USING (scenario, run_id)
        LEFT JOIN spike sp USING (scenario, run_id)
        LEFT JOIN stuck st USING (scenario, run_id)
        LEFT JOIN metrics m USING (scenario, run_id)""",
    "label_lists": """
        SELECT *, list_filter(['goal_failure', 'no_initiation', 'position_error_spike', 'stuck',
                               'high_amcl_uncertainty', 'high_yaw_error', 'path_inefficiency', 'oscillation'],
                              lambda x, i: [goal_failure, no_initiation, position_error_spike, stuck,
                                         high_amcl_uncertainty, high_yaw_error, path_inefficiency,
                                         oscillation][i]) AS labels
        FROM labels""",
    "categories": """
        SELECT scenario, run_id,
               CASE WHEN contains(lower(scenario), 'door-width') OR contains(lower(scenario), 'door-size')
                        THEN 'door-width'
                    WHEN contains(lower(scenario), 'room-size') THEN 'room-size'
                    WHEN contains(lower(scenario), 'hallway-window') THEN 'hallway-window'
                    WHEN contains(lower(scenario), 'everything-failure') THEN 'everything-failure'
                    WHEN contains(lower(scenario), 'floorplan-failure') THEN 'floorplan-failure'
                    ELSE 'other' END AS category
        FROM runs""",
    "summary": """
        SELECT v.scenario, v.run_id, c.category, o.outcome, m.mean_pos_error, m.rmse_pos, m.mean_yaw_error,
               m.duration, m.path_efficiency, m.mean_linear_velocity AS mean_velocity,
               m.trajectory_smoothness AS smoothness, m.mean_amcl_uncertainty AS amcl_uncertainty,
               CAST(len(l.labels) AS INTEGER) AS anomaly_count,
               CASE WHEN len(l.labels) = 0 THEN 'none' ELSE array_to_string(l.labels, ',') END AS anomalies
        FROM valid v JOIN categories c USING (scenario, run_id) JOIN outcomes o USING (scenario, run_id)
        JOIN metrics m USING (scenario, run_id) JOIN label_lists l USING (scenario, run_id)""",
}

# Early-warning window, its features, floor plans and rule-mining definitions.
_CTES.update({
    "ew0": """
        SELECT scenario, run_id, t, pos_error, yaw_error, linear_vel, angular_vel, est_x, est_y, gt_x, gt_y,
               min(t) OVER p AS t0, max(t) OVER p AS tn, count(*) OVER p AS n,
               row_number() OVER (PARTITION BY scenario, run_id ORDER BY t) AS rn
        FROM samples WINDOW p AS (PARTITION BY scenario, run_id)""",
    "ew1": """
        SELECT *, count(*) FILTER (WHERE t <= t0 + 0.3::DOUBLE * (tn - t0)) OVER (PARTITION BY scenario, run_id)
                  AS n_in
        FROM ew0 WHERE n >= 5 AND tn > t0""",
    "early": """
        SELECT scenario, run_id, t, pos_error, yaw_error, linear_vel, angular_vel, est_x, est_y, gt_x, gt_y
        FROM ew1
        WHERE CASE WHEN n_in >= 3 THEN t <= t0 + 0.3::DOUBLE * (tn - t0)
                   ELSE rn <= greatest(3, floor(n * 0.3::DOUBLE)) END""",
    "early_steps": """
        SELECT *, sqrt(power(est_x - lag(est_x) OVER w, 2) + power(est_y - lag(est_y) OVER w, 2)) AS est_step,
               sqrt(power(gt_x - lag(gt_x) OVER w, 2) + power(gt_y - lag(gt_y) OVER w, 2)) AS gt_step,
               lead(t) OVER w - t AS dt_next, lead(linear_vel) OVER w AS v_next, lead(angular_vel) OVER w AS w_next,
               avg(angular_vel) OVER (PARTITION BY scenario, run_id) AS w_mean,
               count(*) OVER (PARTITION BY scenario, run_id) AS n
        FROM early WINDOW w AS (PARTITION BY scenario, run_id ORDER BY t)""",
    "early_stats": """
        SELECT scenario, run_id,
               avg(pos_error) AS early_mean_pos_error, sqrt(avg(pos_error * pos_error)) AS early_rmse_pos,
               max(pos_error) AS early_max_pos_error, stddev_pop(pos_error) AS early_std_pos_error,
               CASE WHEN avg(pos_error) > 0 THEN stddev_pop(pos_error) / avg(pos_error) ELSE 0.0 END
                   AS early_pos_error_cv,
               avg(yaw_error) AS early_mean_yaw_error, max(yaw_error) AS early_max_yaw_error,
               stddev_pop(yaw_error) AS early_std_yaw_error,
               coalesce(sum(est_step), 0.0) AS early_path_length, max(t) - min(t) AS early_duration,
               CASE WHEN coalesce(sum(est_step), 0.0) = 0 THEN 0.0
                    ELSE coalesce(sum(gt_step), 0.0) / sum(est_step) END AS early_path_efficiency,
               avg(linear_vel) AS early_mean_velocity, max(linear_vel) AS early_max_velocity,
               stddev_pop(linear_vel) AS early_std_velocity,
               avg(angular_vel) AS early_mean_angular_vel, max(angular_vel) AS early_max_angular_vel
        FROM early_steps GROUP BY scenario, run_id""",
    "early_trend": """
        SELECT scenario, run_id,
               CASE WHEN count(*) FILTER (WHERE isfinite(pos_error) AND isfinite(t)) >= 3
                    THEN coalesce(CASE WHEN isfinite(regr_slope(CASE WHEN isfinite(pos_error) THEN pos_error END,
                                                                CASE WHEN isfinite(pos_error) THEN t END))
                                       THEN regr_slope(CASE WHEN isfinite(pos_error) THEN pos_error END,
                                                       CASE WHEN isfinite(pos_error) THEN t END) END, 0.0)
                    ELSE 0.0 END AS early_pos_error_trend,
               CASE WHEN count(*) FILTER (WHERE isfinite(yaw_error) AND isfinite(t)) >= 3
                    THEN coalesce(CASE WHEN isfinite(regr_slope(CASE WHEN isfinite(yaw_error) THEN yaw_error END,
                                                                CASE WHEN isfinite(yaw_error) THEN t END))
                                       THEN regr_slope(CASE WHEN isfinite(yaw_error) THEN yaw_error END,
                                                       CASE WHEN isfinite(yaw_error) THEN t END) END, 0.0)
                    ELSE 0.0 END AS early_yaw_error_trend,
               CASE WHEN count(*) FILTER (WHERE isfinite(linear_vel) AND isfinite(t)) >= 3
                    THEN coalesce(CASE WHEN isfinite(regr_slope(CASE WHEN isfinite(linear_vel) THEN linear_vel END,
                                                                CASE WHEN isfinite(linear_vel) THEN t END))
                                       THEN regr_slope(CASE WHEN isfinite(linear_vel) THEN linear_vel END,
                                                       CASE WHEN isfinite(linear_vel) THEN t END) END, 0.0)
                    ELSE 0.0 END AS early_velocity_trend
        FROM early GROUP BY scenario, run_id""",
    "early_dyn": """
        SELECT scenario, run_id,
               CASE WHEN max(n) >= 3 THEN coalesce(avg(abs(w_next - angular_vel)
                    / CASE WHEN dt_next = 0 THEN 1e-6 ELSE dt_next END), 0.0) ELSE 0.0 END AS early_smoothness,
               coalesce(avg(abs(v_next - linear_vel) / CASE WHEN dt_next = 0 THEN 1e-6 ELSE dt_next END), 0.0)
                   AS early_mean_lin_acc,
               coalesce(max(abs(v_next - linear_vel) / CASE WHEN dt_next = 0 THEN 1e-6 ELSE dt_next END), 0.0)
                   AS early_max_lin_acc,
               count(*) FILTER (WHERE linear_vel < 0.01) / count(*) AS early_stuck_ratio,
               CASE WHEN max(n) < 3 OR max(t) - min(t) = 0 THEN 0.0
                    ELSE count(*) FILTER (WHERE w_next IS NOT NULL
                                          AND sign(w_next - w_mean) <> sign(angular_vel - w_mean))
                         / (max(t) - min(t)) END AS early_oscillation_freq
        FROM early_steps GROUP BY scenario, run_id""",
    "early_unc": """
        SELECT e.scenario, e.run_id, avg(u.u) AS early_amcl_mean, max(u.u) AS early_amcl_max,
               stddev_pop(u.u) AS early_amcl_std, median(u.u) AS early_amcl_median
        FROM (SELECT scenario, run_id, min(t) AS a, max(t) AS b FROM early GROUP BY ALL) e
        LEFT JOIN (SELECT l.scenario, l.run_id, l.t, sqrt(c.cov[1] + c.cov[8]) AS u
                   FROM localizer l JOIN covariances c USING (scenario, run_id, seq)
                   WHERE isfinite(sqrt(c.cov[1] + c.cov[8]))) u
          ON u.scenario = e.scenario AND u.run_id = e.run_id AND u.t BETWEEN e.a AND e.b
        GROUP BY e.scenario, e.run_id""",
    "early_feats": """
        SELECT s.*, tr.early_pos_error_trend, tr.early_yaw_error_trend, tr.early_velocity_trend,
               d.early_smoothness, d.early_mean_lin_acc, d.early_max_lin_acc, d.early_stuck_ratio,
               d.early_oscillation_freq, u.early_amcl_mean, u.early_amcl_max, u.early_amcl_std,
               u.early_amcl_median,
               l.goal_failure::INT AS label_goal_failure, l.no_initiation::INT AS label_no_initiation,
               l.position_error_spike::INT AS label_position_error_spike, l.stuck::INT AS label_stuck,
               l.high_amcl_uncertainty::INT AS label_high_amcl_uncertainty,
               l.high_yaw_error::INT AS label_high_yaw_error, l.path_inefficiency::INT AS label_path_inefficiency,
               l.oscillation::INT AS label_oscillation
        FROM early_stats s JOIN early_trend tr USING (scenario, run_id)
        JOIN early_dyn d USING (scenario, run_id) JOIN early_unc u USING (scenario, run_id)
        JOIN labels l USING (scenario, run_id)""",
    "spaces": """
        SELECT map, map_order, CAST(i - 1 AS INTEGER) AS space_idx, sp.space_name AS space_name,
               CASE WHEN len(sp.corners) >= 3 THEN [{'x': c[1], 'y': c[2]} FOR c IN sp.corners] END AS corners,
               CASE WHEN len(sp.door) = 2 THEN sp.door[1][1] END AS door_x1,
               CASE WHEN len(sp.door) = 2 THEN sp.door[1][2] END AS door_y1,
               CASE WHEN len(sp.door) = 2 THEN sp.door[2][1] END AS door_x2,
               CASE WHEN len(sp.door) = 2 THEN sp.door[2][2] END AS door_y2
        FROM (SELECT map, map_order, unnest(spaces) AS sp, generate_subscripts(spaces, 1) AS i FROM floor_plans)""",
    "edges": """
        SELECT map, space_idx, CAST(j - 1 AS INTEGER) AS edge_idx, corners[j].x AS x1, corners[j].y AS y1,
               corners[(j % len(corners)) + 1].x AS x2, corners[(j % len(corners)) + 1].y AS y2
        FROM (SELECT map, space_idx, corners, unnest(range(1, len(corners) + 1)) AS j FROM spaces
              WHERE corners IS NOT NULL)""",
    "shoelace": """
        SELECT map, space_idx, abs(sum(x1 * y2 - x2 * y1)) / 2 AS area FROM edges GROUP BY map, space_idx""",
})

# Final projection of each job over the shared definitions.
_SELECTS = {
    "discover_runs": """
        SELECT scenario, run_id, run_dir, n_files, has_poses, has_behaviors, has_bag, has_config FROM runs""",
    "categorize_runs": "SELECT * FROM categories",
    "read_poses": "SELECT * FROM read_poses",
    "read_behaviors": """
        SELECT scenario, run_id, line AS seq, timestamp AS t, behavior_name, status_name FROM bk""",
    "read_localizer": "SELECT * FROM localizer",
    "clean_covariances": "SELECT * FROM covariances",
    "localizer_headings": """
        SELECT scenario, run_id, seq, t,
               atan2(2 * (qw * qz + qx * qy), 1 - 2 * (qy * qy + qz * qz)) AS yaw FROM localizer""",
    "run_outcomes": "SELECT * FROM outcomes",
    "split_pose_frames": "SELECT scenario, run_id, role, t, seq, x, y, yaw FROM frames",
    "align_poses": "SELECT * FROM aligned",
    "trim_idle": "SELECT * FROM trimmed",
    "validate_runs": """
        SELECT scenario, run_id, reason IS NULL AS valid, reason, n_aligned, n_trimmed FROM validity""",
    "pose_errors": "SELECT scenario, run_id, t, pos_error, yaw_error FROM samples",
    "kinematics": """
        SELECT scenario, run_id, t, dt, linear_vel_raw, angular_vel_raw, linear_vel, angular_vel FROM samples""",
    "path_efficiency": """
        SELECT scenario, run_id, coalesce(sum(est_step), 0.0) AS est_length,
               coalesce(sum(gt_step), 0.0) AS gt_length,
               CASE WHEN coalesce(sum(est_step), 0.0) = 0 THEN 0.0
                    ELSE coalesce(sum(gt_step), 0.0) / sum(est_step) END AS path_efficiency
        FROM samples GROUP BY scenario, run_id""",
    "trajectory_smoothness": """
        SELECT scenario, run_id, coalesce(avg(smooth_term), 0.0) AS trajectory_smoothness
        FROM samples GROUP BY scenario, run_id""",
    "localizer_uncertainty": "SELECT * FROM uncertainty",
    "run_metrics": "SELECT * FROM metrics",
    "error_baseline": "SELECT * FROM baseline",
    "flag_goal_failure": "SELECT scenario, run_id, goal_failure FROM labels",
    "flag_no_initiation": "SELECT scenario, run_id, no_initiation FROM labels",
    "flag_error_spike": "SELECT * FROM spike",
    "flag_stuck": "SELECT * FROM stuck",
    "flag_high_uncertainty": "SELECT scenario, run_id, high_amcl_uncertainty FROM labels",
    "flag_high_yaw_error": "SELECT scenario, run_id, high_yaw_error FROM labels",
    "flag_path_inefficiency": "SELECT scenario, run_id, path_inefficiency FROM labels",
    "flag_oscillation": "SELECT scenario, run_id, oscillation FROM labels",
    "label_runs": "SELECT *, CAST(len(labels) AS INTEGER) AS n_labels FROM label_lists",
    "runs_stuck_or_lost": """
        SELECT l.scenario, l.run_id, l.stuck, l.position_error_spike, avg(s.pos_error) AS mean_pos_error,
               max(s.pos_error) AS max_pos_error, count(*) AS n_samples
        FROM labels l JOIN samples s USING (scenario, run_id)
        WHERE l.stuck OR l.position_error_spike
        GROUP BY l.scenario, l.run_id, l.stuck, l.position_error_spike""",
    "run_summary": "SELECT * FROM summary",
    "success_rates": """
        SELECT coalesce(category, 'all') AS category, count(*) AS runs,
               count(*) FILTER (WHERE outcome = 'success') AS successes,
               count(*) FILTER (WHERE outcome = 'success') / count(*) AS success_rate,
               1 - count(*) FILTER (WHERE outcome = 'success') / count(*) AS failure_rate
        FROM valid JOIN categories USING (scenario, run_id) JOIN outcomes USING (scenario, run_id)
        GROUP BY ROLLUP (category)""",
    "dataset_overview": """
        SELECT 'total' AS grouping, 'runs' AS value, count(*) AS n FROM runs
        UNION ALL SELECT 'total', 'with_bag', count(*) FILTER (WHERE has_bag) FROM runs
        UNION ALL SELECT 'total', 'with_localizer', count(*) FROM runs
            WHERE (scenario, run_id) IN (SELECT (scenario, run_id) FROM localizer)
        UNION ALL SELECT 'total', 'valid', count(*) FROM valid
        UNION ALL SELECT 'outcome', outcome, count(*) FROM valid JOIN outcomes USING (scenario, run_id)
            GROUP BY outcome
        UNION ALL SELECT 'category', category, count(*) FROM valid JOIN categories USING (scenario, run_id)
            GROUP BY category""",
    "anomalies_by_category": """
        WITH long AS (SELECT l.scenario, l.run_id, c.category, unnest(l.labels) AS label
                      FROM label_lists l JOIN categories c USING (scenario, run_id)),
             cats AS (SELECT DISTINCT category FROM long),
             names AS (SELECT unnest(['goal_failure', 'no_initiation', 'position_error_spike', 'stuck',
                                      'high_amcl_uncertainty', 'high_yaw_error', 'path_inefficiency',
                                      'oscillation']) AS label)
        SELECT c.category, n.label, count(l.run_id) AS n
        FROM cats c CROSS JOIN names n LEFT JOIN long l ON l.category = c.category AND l.label = n.label
        GROUP BY c.category, n.label""",
    "label_correlation": """
        WITH f AS (SELECT scenario, run_id, unnest(['goal_failure', 'no_initiation', 'position_error_spike',
                          'stuck', 'high_amcl_uncertainty', 'high_yaw_error', 'path_inefficiency',
                          'oscillation']) AS label,
                          unnest([goal_failure, no_initiation, position_error_spike, stuck,
                                  high_amcl_uncertainty, high_yaw_error, path_inefficiency,
                                  oscillation])::INT::DOUBLE AS v FROM labels)
        SELECT a.label AS label_a, b.label AS label_b,
               CASE WHEN stddev_pop(a.v) = 0 OR stddev_pop(b.v) = 0 THEN NULL ELSE corr(a.v, b.v) END AS r
        FROM f a JOIN f b USING (scenario, run_id) GROUP BY a.label, b.label""",
    "early_window": "SELECT * FROM early",
    "early_statistics": "SELECT * FROM early_stats",
    "early_trends": "SELECT * FROM early_trend",
    "early_dynamics": "SELECT * FROM early_dyn",
    "early_uncertainty": "SELECT * FROM early_unc",
    "early_features": "SELECT * FROM early_feats",
    "label_cooccurrence": """
        SELECT a.label AS label_a, b.label AS label_b,
               count(*) FILTER (WHERE a.v AND b.v) AS shared, count(*) FILTER (WHERE a.v OR b.v) AS either,
               CASE WHEN count(*) FILTER (WHERE a.v OR b.v) = 0 THEN 0.0
                    ELSE count(*) FILTER (WHERE a.v AND b.v) / count(*) FILTER (WHERE a.v OR b.v) END AS jaccard,
               coalesce(count(*) FILTER (WHERE a.v AND b.v) / nullif(count(*) FILTER (WHERE a.v OR b.v), 0), 0)
                   > 0.3 AS notable,
               coalesce(count(*) FILTER (WHERE a.v AND b.v) / nullif(count(*) FILTER (WHERE a.v OR b.v), 0), 0)
                   > 0.4 AS cluster
        FROM (SELECT scenario, run_id, unnest(range(8)) AS i,
                     unnest(['goal_failure', 'no_initiation', 'position_error_spike', 'stuck',
                             'high_amcl_uncertainty', 'high_yaw_error', 'path_inefficiency', 'oscillation']) AS label,
                     unnest([goal_failure, no_initiation, position_error_spike, stuck, high_amcl_uncertainty,
                             high_yaw_error, path_inefficiency, oscillation]) AS v
              FROM labels WHERE (scenario, run_id) IN (SELECT (scenario, run_id) FROM early)) a
        JOIN (SELECT scenario, run_id, unnest(range(8)) AS i,
                     unnest(['goal_failure', 'no_initiation', 'position_error_spike', 'stuck',
                             'high_amcl_uncertainty', 'high_yaw_error', 'path_inefficiency', 'oscillation']) AS label,
                     unnest([goal_failure, no_initiation, position_error_spike, stuck, high_amcl_uncertainty,
                             high_yaw_error, path_inefficiency, oscillation]) AS v
              FROM labels WHERE (scenario, run_id) IN (SELECT (scenario, run_id) FROM early)) b
          ON a.scenario = b.scenario AND a.run_id = b.run_id AND a.i < b.i
        GROUP BY a.label, b.label""",
    "metric_histograms": """
        SELECT metric, outcome, CAST(bin AS INTEGER) AS bin, lo + bin * w AS lower, lo + (bin + 1) * w AS upper,
               count(*) AS n
        FROM (SELECT metric, outcome, v, lo, (hi - lo) / 30 AS w,
                     CASE WHEN hi = lo THEN 0 ELSE least(floor((v - lo) / ((hi - lo) / 30)), 29) END AS bin
              FROM (SELECT *, min(v) OVER g AS lo, max(v) OVER g AS hi FROM (
                      UNPIVOT (SELECT outcome, mean_pos_error, rmse_pos, mean_yaw_error, duration, path_efficiency,
                                      mean_velocity, smoothness, amcl_uncertainty
                               FROM summary WHERE outcome IN ('success', 'failure'))
                      ON mean_pos_error, rmse_pos, mean_yaw_error, duration, path_efficiency, mean_velocity,
                         smoothness, amcl_uncertainty INTO NAME metric VALUE v)
                    WHERE v IS NOT NULL WINDOW g AS (PARTITION BY metric, outcome)))
        GROUP BY metric, outcome, bin, lo, w""",
    "sample_trajectories": """
        SELECT s.scenario, s.run_id, o.outcome, s.t, s.est_x, s.est_y, s.gt_x, s.gt_y, s.pos_error,
               s.t = min(s.t) OVER r AS is_start, s.t = max(s.t) OVER r AS is_end
        FROM samples s JOIN (
            SELECT scenario, run_id, outcome FROM valid JOIN outcomes USING (scenario, run_id)
            WHERE outcome IN ('success', 'failure')
            QUALIFY row_number() OVER (PARTITION BY outcome ORDER BY scenario COLLATE "C", run_id) <= 2) o
          USING (scenario, run_id)
        WINDOW r AS (PARTITION BY s.scenario, s.run_id)""",
    "read_floor_plans": """
        SELECT s.map, s.map_order, s.space_idx, s.space_name, s.corners, s.door_x1, s.door_y1, s.door_x2,
               s.door_y2,
               CASE WHEN s.door_x1 IS NULL THEN 0.0
                    ELSE sqrt(power(s.door_x2 - s.door_x1, 2) + power(s.door_y2 - s.door_y1, 2)) END AS door_width,
               (s.door_x1 + s.door_x2) / 2 AS door_cx, (s.door_y1 + s.door_y2) / 2 AS door_cy, a.area
        FROM spaces s LEFT JOIN shoelace a USING (map, space_idx)""",
    "floor_plan_edges": "SELECT * FROM edges",
    "map_summary": """
        SELECT f.map,
               coalesce((SELECT least(max(e.x1) - min(e.x1), max(e.y1) - min(e.y1)) FROM edges e
                         JOIN spaces c ON c.map = e.map AND c.space_idx = e.space_idx
                         WHERE e.map = f.map AND c.space_name = 'corridor'
                           AND c.space_idx = (SELECT min(space_idx) FROM spaces c2
                                              WHERE c2.map = f.map AND c2.space_name = 'corridor'
                                                AND c2.corners IS NOT NULL)), 1.67) AS corridor_width,
               coalesce((SELECT min(sqrt(power(door_x2 - door_x1, 2) + power(door_y2 - door_y1, 2))) FROM spaces d
                         WHERE d.map = f.map AND d.door_x1 IS NOT NULL
                           AND sqrt(power(door_x2 - door_x1, 2) + power(door_y2 - door_y1, 2)) > 0), 1.0)
                   AS min_door_width
        FROM floor_plans f""",
    "assign_maps": """
        SELECT r.scenario, r.run_id, coalesce(m.map, (SELECT map FROM floor_plans ORDER BY map_order LIMIT 1)) AS map,
               m.map IS NOT NULL AS map_matched
        FROM runs r LEFT JOIN (
            SELECT r2.scenario, r2.run_id, arg_min(f.map, f.map_order) AS map
            FROM runs r2 JOIN floor_plans f ON true JOIN map_aliases a
              ON contains(lower(f.map), a.map_key) AND contains(lower(r2.scenario), a.scenario_pattern)
            GROUP BY r2.scenario, r2.run_id) m USING (scenario, run_id)""",
    "normalize_time_units": """
        SELECT 'poses' AS source, scenario, run_id, seq,
               CASE WHEN median(t) OVER s > 1e8 THEN t / 1e9 ELSE t END AS t_s,
               coalesce(median(t) OVER s > 1e8, false) AS divided
        FROM read_poses WINDOW s AS (PARTITION BY scenario, run_id, frame)
        UNION ALL
        SELECT 'localizer', scenario, run_id, seq,
               CASE WHEN median(t_ns) OVER s > 1e8 THEN t_ns / 1e9 ELSE t_ns::DOUBLE END,
               coalesce(median(t_ns) OVER s > 1e8, false)
        FROM localizer WINDOW s AS (PARTITION BY scenario, run_id)""",
    "pose_quality_report": """
        WITH raw AS (SELECT scenario, run_id, count(*) AS n_rows FROM pose_keyed
                     WHERE (scenario, run_id) IN (SELECT (scenario, run_id) FROM runs) GROUP BY ALL),
             own AS (SELECT *, timestamp < max(timestamp) OVER (PARTITION BY scenario, run_id, frame ORDER BY line
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
                     FROM pose_lines WHERE finite AND frame IN ('nav2_turtlebot4_base_link_gt', 'base_link')),
             lines AS (SELECT scenario, run_id, count(*) AS n_lines, count(*) FILTER (WHERE NOT finite) AS n_nonfinite,
                              count(*) FILTER (WHERE finite AND frame NOT IN ('nav2_turtlebot4_base_link_gt',
                                                                               'base_link')) AS n_other
                       FROM pose_lines GROUP BY ALL),
             ownc AS (SELECT scenario, run_id, count(*) AS n_own, count(DISTINCT (frame, timestamp)) AS n_distinct,
                             count(*) FILTER (WHERE late) AS n_late FROM own GROUP BY ALL)
        SELECT r.scenario, r.run_id, r.n_rows, r.n_rows - l.n_lines AS n_copies, l.n_nonfinite,
               l.n_other AS n_other_frames, coalesce(o.n_own - o.n_distinct, 0) AS n_repeated_t,
               coalesce(o.n_late, 0) AS n_late
        FROM raw r JOIN lines l USING (scenario, run_id) LEFT JOIN ownc o USING (scenario, run_id)""",
}


def _statement(final: str, root: str = ROOT) -> str:
    if final.lstrip().upper().startswith("WITH"):
        final = f"SELECT * FROM ({final})"
    ctes = ",\n".join(f"{name} AS ({body.replace("{root}", root)})" for name, body in _CTES.items())
    return f"WITH {ctes}\n{final}"


def reference_statements(root: str = ROOT) -> dict[str, str]:
    """Job name -> full DuckDB statement over the raw tables."""
    return {name: _statement(final, root) for name, final in _SELECTS.items()}
