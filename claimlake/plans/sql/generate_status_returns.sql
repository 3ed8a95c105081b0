-- uses: status_items
WITH lines AS (
    SELECT file_id, item_no, status,
        '  <ClaimStatus><ResourceReference>'
            || replace(replace(replace(coalesce(resource_ref, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
            || '</ResourceReference><ISRC>'
            || replace(replace(replace(coalesce(isrc, ''), '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
            || '</ISRC><Status>' || status || '</Status>'
            || coalesce('<Reason>' || reason || '</Reason>', '') || e'</ClaimStatus>\n' AS line
    FROM status_items
), documents AS (
    SELECT file_id, lot, message_id,
        e'<?xml version="1.0" encoding="UTF-8"?>\n<RightsClaimStatusUpdate>\n  <RelatedMessageId>'
            || replace(replace(replace(message_id, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
            || e'</RelatedMessageId>\n' || coalesce(string_agg(line, '' ORDER BY item_no), '')
            || e'</RightsClaimStatusUpdate>\n' AS status_xml,
        count(item_no) AS item_count,
        count(*) FILTER (status = 'Accepted') AS accepted,
        count(*) FILTER (status = 'PotentialConflict') AS conflicts,
        count(*) FILTER (status = 'Rejected') AS rejected
    FROM loaded_messages
    LEFT JOIN lines USING (file_id)
    GROUP BY file_id, lot, message_id
)
SELECT file_id, lot, message_id, status_xml, sha256(status_xml) AS sha256,
    item_count, accepted, conflicts, rejected
FROM documents
