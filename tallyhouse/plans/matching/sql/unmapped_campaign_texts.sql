-- uses: campaign_texts, matcher_entries
-- The campaigns that go into requests, however they are packed.
FROM campaign_texts ANTI JOIN matcher_entries ON campaign_ref = platform || '::' || campaign_id
