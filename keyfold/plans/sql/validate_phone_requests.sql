-- Reasons each phone request is rejected.
SELECT request_id, is_valid, reasons FROM requests_judged WHERE kind = 'phone'
