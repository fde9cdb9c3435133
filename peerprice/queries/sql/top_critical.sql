SELECT flagging_stage.*, position FROM flagging_stage JOIN critical_flag_lines USING (listing_id, context_id)
