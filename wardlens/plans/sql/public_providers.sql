-- Each current facility once for every service that it offers through SUS.
-- uses: current_facilities, offered_services
SELECT * FROM current_facilities JOIN offered_services USING (co_unidade) WHERE is_public
