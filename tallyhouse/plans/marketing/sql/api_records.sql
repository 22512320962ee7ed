-- Advertising records whose payload, as `body`, is null unless it is valid JSON.
SELECT *, if(json_valid(payload), payload, NULL)::JSON AS body FROM ad_api_records WHERE object_id IS NOT NULL
