-- Reasons each name request is rejected.
SELECT request_id, is_valid, reasons FROM requests_judged WHERE kind = 'name'
