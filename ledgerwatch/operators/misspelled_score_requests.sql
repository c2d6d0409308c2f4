-- Requested accounts that sent nothing, with senders equal but for a-z/A-Z and outer white space.
SELECT r.account_id AS requested_account, s.account_id AS known_account, r.requests, s.risk_score, s.risk_level
FROM (SELECT account_id, count(*)::BIGINT AS requests FROM score_requests
      WHERE account_id IS NOT NULL AND account_id NOT IN (SELECT name_orig FROM t) GROUP BY account_id) r
JOIN {account_risk_scores} s
  ON translate(trim(r.account_id, chr(32) || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
   = translate(trim(s.account_id, chr(32) || chr(9) || chr(10) || chr(13)), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
