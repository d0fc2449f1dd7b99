-- Mean episode total of each complete block of five episodes per run.
WITH steps AS (
  SELECT run_id, step, max(reward) AS reward, bool_or(done) AS done
  FROM reward_log GROUP BY run_id, step),
numbered AS (
  SELECT *, 1 + coalesce(sum(done::INT) OVER (PARTITION BY run_id ORDER BY step
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS episode,
         sum(done::INT) OVER (PARTITION BY run_id) AS total_done
  FROM steps),
totals AS (
  SELECT run_id, episode, sum(reward) AS total_reward
  FROM numbered WHERE episode <= total_done GROUP BY run_id, episode)
SELECT run_id, (episode - 1) // 5 + 1 AS block, ((episode - 1) // 5 + 1) * 5 AS last_episode,
       avg(total_reward) AS mean_total
FROM totals GROUP BY run_id, (episode - 1) // 5 + 1 HAVING count(*) = 5
