-- uses: earlier_picks as old_run, refreshed_picks as new_run, downloaded_universe as listed
SELECT schemecode, quarter, coalesce(listed.schemename, old_run.schemename) AS schemename,
       old_run.prediction_prob AS old_prob, new_run.prediction_prob AS new_prob,
       CASE WHEN old_run.is_pick AND new_run.is_pick THEN 'stayed'
            WHEN new_run.is_pick THEN 'entered'
            WHEN old_run.is_pick THEN 'exited'
            ELSE 'unpicked' END AS pick_change
FROM old_run FULL JOIN new_run USING (schemecode, quarter) LEFT JOIN listed USING (schemecode)
