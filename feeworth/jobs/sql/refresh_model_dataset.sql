-- uses: earlier_dataset as old, build_model_dataset as new
SELECT schemecode, quarter,
       CASE WHEN old.nav_date IS NULL THEN 'inserted'
            WHEN new.nav_date IS NULL THEN 'deleted'
            WHEN old.commission_justified <> new.commission_justified THEN 'relabelled'
            ELSE 'same_label' END AS change_type,
       old.commission_justified AS old_label, new.commission_justified AS new_label,
       new.net_alpha, new.future_net_alpha
FROM old FULL JOIN new USING (schemecode, quarter)
